"""Text fingerprints for Lempel-Ziv Jaccard similarity, based on Raff and Nicholas (2017).

A text is parsed into Lempel-Ziv phrases, each the shortest string that is not yet in its
dictionary. The fingerprint is a bottom-k MinHash signature of that phrase set, so comparing two
fingerprints estimates the Jaccard similarity of their sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rollbook.llm.arrays import splitmix64
from rollbook.llm.frames import utf8_bytes

SIGNATURE_HASHES = 128
# As in LZ compression, the dictionary is reset after this many input bytes to bound memory use.
DICTIONARY_BYTES = 1 << 21
_HASH_DTYPE = np.dtype(">u4")


def phrase_fingerprint(
    text: Column | str, num_hashes: int = SIGNATURE_HASHES
) -> Column:
    """Return the ``num_hashes`` smallest 32-bit phrase hashes of the full text, sorted ascending, as binary.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint.
    """

    @arrow_udf("binary")
    def fingerprint_phrases(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_signature(text.as_py(), num_hashes) for text in texts],
            pa.binary(),
        )

    return fingerprint_phrases(utf8_bytes(text))


def fingerprint_similarity(
    left: Column | str, right: Column | str, num_hashes: int = SIGNATURE_HASHES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of size ``num_hashes``.

    Returns 1 for identical fingerprints, including empty ones, and null if either is null.
    """

    @arrow_udf("double")
    def compare_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [
                None if None in pair else _estimate_jaccard(*pair, num_hashes)
                for pair in pairs
            ],
            pa.float64(),
        )

    return compare_fingerprints(left, right)


def encode_phrases(text: bytes) -> set[int]:
    """Return the Lempel-Ziv phrases of a text, each encoded in base 257 as a leading 1 followed by its bytes.

    An incomplete trailing phrase is already in the dictionary.
    """
    dictionary, phrase = set(), 257
    for byte in text:
        phrase += byte
        if phrase in dictionary:
            phrase *= 257
        else:
            dictionary.add(phrase)
            phrase = 257
    return dictionary


def _minhash_signature(text: bytes, num_hashes: int) -> bytes:
    min_hashes = np.empty(0, np.uint32)
    for start in range(0, len(text), DICTIONARY_BYTES):
        phrase_codes = encode_phrases(text[start : start + DICTIONARY_BYTES])
        # Python hashes an integer to its value modulo 2**61 - 1, which is deterministic across processes.
        raw_hashes = np.fromiter(
            map(hash, phrase_codes), np.int64, len(phrase_codes)
        ).view(np.uint64)
        sorted_hashes = np.sort(
            np.concatenate([min_hashes, splitmix64(raw_hashes).astype(np.uint32)])
        )
        min_hashes = sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ][:num_hashes]
    return min_hashes.astype(_HASH_DTYPE).tobytes()


def _estimate_jaccard(left: bytes, right: bytes, num_hashes: int) -> float:
    """Return the fraction of the union's ``num_hashes`` smallest hashes that appear in both signatures."""
    if left == right:
        return 1.0
    _, counts = np.unique(
        np.frombuffer(left + right, _HASH_DTYPE).astype(np.uint32), return_counts=True
    )
    return np.count_nonzero(counts[:num_hashes] == 2) / len(counts[:num_hashes])
