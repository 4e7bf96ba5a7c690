"""XXH64 hashing of many slices of one buffer, vectorized across slices of equal length."""

import numpy as np
from xxhash import xxh64_intdigest

from shelfwise.llm.vectors import runs

# The five primes of the XXH64 specification.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32
# Hash slices this long or longer individually: few share a length, and per-byte overhead is low.
LONG_BYTES = 64


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each `data[start:end]`."""
    lengths = np.minimum(ends - starts, LONG_BYTES).astype(np.uint8)
    order = lengths.argsort(stable=True)
    hashes = np.empty(len(starts), "<u8")
    for run_start, run_length in zip(*runs(lengths[order])):
        indices = order[run_start : run_start + run_length]
        if (length := int(lengths[indices[0]])) < LONG_BYTES:
            hashes[indices] = _xxh64_vectorized(data, starts[indices], length, seed)
        else:
            slices = zip(starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.fromiter(
                (xxh64_intdigest(data[start:end], seed) for start, end in slices), "<u8"
            )
    return hashes


def _xxh64_vectorized(
    data: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, size: int) -> np.ndarray:
        sliding_view = np.ndarray(
            len(data) - offset - size + 1, f"<u{size}", data, offset, strides=1
        )
        return sliding_view[starts].astype(np.uint64, copy=False)

    def init_accumulator(seed_delta: int) -> np.ndarray:
        return np.array([(seed + seed_delta) % 2**64], np.uint64)

    state = init_accumulator(PRIME_5)
    striped_bytes = length - length % STRIPE_BYTES
    if striped_bytes:
        lanes = [
            init_accumulator(seed_delta)
            for seed_delta in (PRIME_1 + PRIME_2, PRIME_2, 0, -PRIME_1)
        ]
        for offset in range(0, striped_bytes, STRIPE_BYTES):
            lanes = [
                _xxh64_round(read_uint(offset + 8 * i, 8), lane)
                for i, lane in enumerate(lanes)
            ]
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(lane)) * PRIME_1 + PRIME_4

    state = state + length
    for offset in range(striped_bytes, length - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(read_uint(offset, 8)), 27) * PRIME_1
            + PRIME_4
        )
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(length - length % 8, 4) * PRIME_1, 23)
            * PRIME_2
            + PRIME_3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(offset, 1) * PRIME_5, 11) * PRIME_1

    state = (state ^ state >> 33) * PRIME_2
    state = (state ^ state >> 29) * PRIME_3
    return state ^ state >> 32


def _xxh64_round(values: np.ndarray, lane: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(values * PRIME_2 + lane, 31) * PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
