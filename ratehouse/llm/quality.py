"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

Counts of a text give four ratios, and a document fails where a ratio exceeds its
cutoff. Whole sets of cutoffs are tried on labelled documents, apart for each language,
in a fixed order from lenient to strict: a set is allowed if an exact binomial test shows
that it rejects at most a stated share of good documents, and the last one before the
first failure is used. As each set rejects all that the one before it does, this order
needs no correction for the number of sets, only for that of languages. Without enough
labelled documents nothing is rejected. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.storage import frozen

MIN_WORDS = 50
#: Cutoffs tried for each ratio, from strict to lenient.
CUTOFFS = {
    "symbol_ratio": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 1.0],
    "word_length": [5.5, 5.75, 6.0, 6.25, 6.5, 7.0, 7.5, 8.0, 9.0],
    "line_copies": [0.005, 0.01, 0.02, 0.03, 0.05, 0.1],
    "repeat_ratio": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
}
#: From lenient to strict, each set tightens (or adds) one cutoff of the set before it, each ratio in turn.
CUTOFF_SETS: list[dict[str, float]] = []
for _step in range(1, max(map(len, CUTOFFS.values())) + 1):
    for _name, _cuts in CUTOFFS.items():
        if _step <= len(_cuts):
            CUTOFF_SETS.append({**(CUTOFF_SETS[-1] if CUTOFF_SETS else {}), _name: _cuts[-_step]})
MAX_FALSE_REJECTION, ERROR_RATE = 0.02, 0.05
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BROADCAST_ROWS = 10_000
_GAPS = r" \t\n\u000B\u000C\r"


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of :data:`COUNTS` and base_failed to ``docs`` by its column ``text`` (null: no words).

    Repeated words lie in a 3-word window that the text holds more than once. Windows
    are sorted as one number each, a hash above and the place below; the hash keeps at
    least 64 bits less the bits of the place.
    """
    own = [c for c in docs.columns if c not in (*COUNTS, "base_failed")]
    step = docs.select(
        *own,
        F.expr(f"split(btrim(coalesce(text, ''), '{_GAPS}'), '[\\\\x20\\\\x09-\\\\x0D]+')").alias("_words"),
        F.expr(
            f"filter(split(coalesce(text, ''), '\\n'), line -> length(btrim(line, '{_GAPS}')) > 0)"
        ).alias("_lines"),
        F.expr("length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', ''))").cast("bigint").alias("n_symbols"),
    )
    step = step.select(
        *own,
        "n_symbols",
        F.expr("if(_words[0] = '', 0L, cast(size(_words) as bigint))").alias("n_words"),
        F.expr("cast(length(array_join(_words, '')) as bigint)").alias("word_chars"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)").alias("n_dup_lines"),
        F.expr("transform(_words, w -> xxhash64(w))").alias("_hashes"),
        F.expr("length(bin(size(_words)))").alias("_bits"),
    )
    step = step.select(
        *own,
        *(c for c in COUNTS if c != "n_repeat_words"),
        "_bits",
        F.expr(
            """sort_array(transform(
                 if(n_words < 3, array(), slice(_hashes, 1, cast(n_words as int) - 2)),
                 (h, i) -> shiftleft(xxhash64(h, _hashes[i + 1], _hashes[i + 2]), _bits) | i))"""
        ).alias("_windows"),
    )
    step = step.select(
        *own,
        *(c for c in COUNTS if c != "n_repeat_words"),
        F.expr(
            """transform(
                 filter(_windows, (w, i) -> shiftright(w, _bits) <=> shiftright(get(_windows, i - 1), _bits)
                                         or shiftright(w, _bits) <=> shiftright(get(_windows, i + 1), _bits)),
                 w -> w & (shiftleft(1L, _bits) - 1))"""
        ).alias("_places"),
    )
    counted = step.select(
        *own,
        *(c for c in COUNTS if c != "n_repeat_words"),
        F.expr("cast(size(array_distinct(flatten(transform(_places, p -> array(p, p + 1, p + 2))))) as bigint)").alias(
            "n_repeat_words"
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _ratios() -> dict:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_ratio": F.col("n_symbols") / words,
        "word_length": F.col("word_chars") / words,
        "line_copies": F.col("n_dup_lines") / words,
        "repeat_ratio": F.col("n_repeat_words") / words,
    }


def allowed_cutoffs(
    counted: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE_REJECTION, error: float = ERROR_RATE
) -> DataFrame:
    """The strictest allowed set of cutoffs by language: lang, then a column for each ratio (null: none).

    ``counted`` has doc_id, lang and the counts; ``labels`` has doc_id and quality (1 is
    good; ids with conflicting labels are left out). With probability ``1 - error``, no
    language loses more than ``max_false`` of the good documents that pass the base rules.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    holdout = counted.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    ratios = _ratios()
    rejected = F.array(
        *(
            F.struct(
                F.lit(i).alias("nth"),
                F.count_if(reduce(or_, (ratios[name] > cut for name, cut in cuts.items()))).alias("k"),
                *(F.lit(cuts.get(name)).cast("double").alias(name) for name in CUTOFFS),
            )
            for i, cuts in enumerate(CUTOFF_SETS)
        )
    )
    tried = frozen(holdout.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), rejected.alias("tests")))
    corrected = error / max(1, tried.count())
    tried = tried.select("lang", "n", F.inline("tests")).withColumn("p", F.lit(max_false))
    # Rejections only grow along the order, so all sets before an allowed one are allowed too.
    allowed = tried.where("k < n * p").where(_binomial_tail() <= corrected)
    strictest = allowed.groupBy("lang").agg(F.max_by(F.struct(*CUTOFFS), "nth").alias("cuts"))
    return strictest.select("lang", "cuts.*")


def _binomial_tail():
    """Probability of at most ``k`` rejections among ``n`` if each had the probability ``p``."""
    return F.expr(
        """aggregate(
             sequence(0L, k),
             named_struct('log_term', n * ln(1 - p), 'total', 0D),
             (s, i) -> named_struct(
               'log_term', s.log_term + ln(greatest(n - i, 1L) / (i + 1D)) + ln(p / (1 - p)),
               'total', s.total + exp(s.log_term)),
             s -> s.total)"""
    )


def with_verdict(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false if the base rules fail or a ratio exceeds its cutoff for the document's language."""
    cutoffs = frozen(cutoffs.select(F.col("lang").alias("_lang"), *(F.col(n).alias(f"_{n}") for n in CUTOFFS)))
    if cutoffs.count() <= BROADCAST_ROWS:
        cutoffs = F.broadcast(cutoffs)
    judged = counted.join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    exceeds = F.lit(False)
    for name, ratio in _ratios().items():
        exceeds = exceeds | F.coalesce(ratio > F.col(f"_{name}"), F.lit(False))
    kept = ~F.col("base_failed") & ~exceeds
    return judged.select(*counted.columns, kept.alias("kept"))
