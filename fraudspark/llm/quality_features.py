"""Language-agnostic character, word and repetition features for separating prose from low-quality text."""

import math
import operator
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

# ASCII character classes. Non-ASCII bytes count as lowercase letters, and other control characters as symbols.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,",
    "!?",
    "'\"-:;()",
)
_SYMBOL_CLASS = len(_CHAR_CLASSES)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL_CLASS,
        )
        for byte in range(128)
    ]
    + [0] * 128
)
_PUNCTUATION = string.punctuation.encode()
_SENTENCE_ENDS = (b".", b"!", b"?")
_N_RATIOS = _SYMBOL_CLASS + 1 + 6
N_FEATURES = 2 * _N_RATIOS + 2


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` values per text. Null or whitespace-only texts get a row of NaNs."""
    return np.array(
        [_extract_features(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
    ).reshape(-1, N_FEATURES)


def _extract_features(text: bytes) -> np.ndarray:
    words = text.split()
    if not words:
        return np.full(N_FEATURES, np.nan)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = [
        *np.bincount(_BYTE_TO_CLASS, byte_counts) / len(text),
        1 - len(text.translate(None, _PUNCTUATION).split()) / len(words),
        1 - len(set(words)) / len(words),
        1 - (len(set(pairwise(words))) + 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    # The square-root transform makes a linear model more sensitive to small ratios.
    return np.concatenate(
        [
            ratios,
            np.sqrt(ratios),
            [math.log(len(words)), math.log(len(text) / len(words))],
        ]
    )
