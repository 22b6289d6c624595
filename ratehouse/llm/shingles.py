"""Sets of word shingles as 64-bit hashes, for comparing texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_IN_SHINGLE = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r" \t\n\u000B\u000C\r"


def shingle_sets(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the columns ``others`` and ``shingles``, the sorted distinct hashes of each 5-word run of ``text``.

    Only A-Z are lower-cased, and words end at ASCII white space. A shorter text is one
    shingle; a text without words, or null, has none.
    """
    lower = f"if(octet_length(text) = length(text), lower(text), translate(text, '{_UPPER}', '{_LOWER}'))"
    words = docs.select(
        "doc_id",
        *others,
        F.expr(f"split(btrim(coalesce({lower}, ''), '{_GAPS}'), '[\\\\x20\\\\x09-\\\\x0D]+')").alias("_words"),
    )
    hashes = words.select(
        "doc_id",
        *others,
        F.expr("transform(if(_words[0] = '', slice(_words, 1, 0), _words), w -> xxhash64(w))").alias("_hashes"),
    )
    rest = ", ".join(f"_hashes[i + {k}]" for k in range(1, WORDS_IN_SHINGLE))
    return hashes.select(
        "doc_id",
        *others,
        F.expr(
            f"""sort_array(array_distinct(
                  if(size(_hashes) between 1 and {WORDS_IN_SHINGLE - 1}, array(xxhash64(size(_hashes), _hashes)),
                     transform(slice(_hashes, 1, greatest(size(_hashes) - {WORDS_IN_SHINGLE - 1}, 0)),
                               (h, i) -> xxhash64(h, {rest})))))"""
        ).alias("shingles"),
    )
