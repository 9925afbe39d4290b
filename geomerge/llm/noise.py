"""Synthetic noise text, used as negative training examples for a language classifier."""

import string

import numpy as np

_TEXTS_PER_SOURCE, _CHARACTERS = 400, 256

# Alphabets of identifiers, hashes and encoded data.
_ASCII_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_letters,
    string.ascii_letters + string.digits + "+/",
    string.digits + "abcdef",
    string.ascii_letters + string.digits + string.punctuation,
)

# Code point ranges to sample alphabets from, as (low, high, alphabet size). They cover the two-byte UTF-8 scripts,
# South Asian, Southeast Asian and African scripts, and kana, Han and Hangul.
_SCRIPT_RANGES = (
    (0x100, 0x370, 32),
    (0x370, 0x530, 32),
    (0x530, 0x800, 32),
    (0x900, 0x2000, 64),
    (0x3040, 0xD7A4, 2048),
)


def generate_noise_texts(seed: int) -> list[str]:
    """Generate random strings from ASCII and Unicode script alphabets. Most are split into words by spaces."""
    rng = np.random.default_rng(seed)
    alphabets = [
        list(map(ord, letters)) for letters in _ASCII_ALPHABETS
    ] * _TEXTS_PER_SOURCE
    for low, high, size in _SCRIPT_RANGES:
        alphabets += [
            np.arange(start, start + size)
            for start in rng.integers(low, high - size, _TEXTS_PER_SOURCE)
        ]

    def generate_text(alphabet: list[int] | np.ndarray) -> str:
        is_space = rng.random(_CHARACTERS) < rng.choice([0, 0.1, 0.15, 0.2])
        return " ".join(
            "".join(
                map(
                    chr, np.where(is_space, ord(" "), rng.choice(alphabet, _CHARACTERS))
                )
            ).split()
        )

    return list(map(generate_text, alphabets))
