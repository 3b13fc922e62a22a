"""Quality filtering with a ledger of rule outcomes.

Every rule is evaluated once per document. The ledger keeps what was measured
and one failure bit per rule, so policies (named, versioned sets of rules) are
applied, compared and ablated later without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import read_table

SYMBOLS = b"#*$%&|<>"
NOT_LETTERS = bytes(b for b in range(33, 127) if not chr(b).isalpha())
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper_words", "n_letter_words"]

#: Rules in the order of their bits: name and the condition under which a
#: document fails. New rules go to the end, so that stored ledgers stay valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "few_letters": "10 * n_letter_words < 8 * n_words",
    "repeated_lines": "100 * n_dup_lines > 35 * n_lines",
    "shouting": "10 * n_upper_words > 3 * n_words",
}

#: Policy versions: the rules that a kept document must pass.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text.

    Words are runs of bytes other than ASCII white space. A letter word has an
    ASCII letter or any character beyond ASCII.
    """
    words = text.split()
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        count = Counter(triples)
        covered = np.zeros(len(words), bool)
        starts = np.flatnonzero(np.fromiter((count[t] > 1 for t in triples), bool, len(triples)))
        for k in range(3):
            covered[starts + k] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    continuation = len(text) - len(text.decode())
    return (len(words), sum(map(len, words)) - continuation, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated, sum(map(bytes.isupper, words)),
            len(text.translate(None, NOT_LETTERS).split()))


def ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``docs`` without its text, with all measurements and ``failed_rules``.

    Bit k of ``failed_rules`` is set if the document fails the k-th rule. A NULL
    text has no words. Repeated rows are judged alike; an empty table gives an
    empty ledger. Input columns with the name of a measurement are replaced.
    """

    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in rows.reshape(-1, len(MEASURES)).T.copy()], MEASURES)

    udf = F.arrow_udf(measured, ", ".join(f"{m} bigint" for m in MEASURES))
    rest = [c for c in docs.columns if c not in ("text", "failed_rules", *MEASURES)]
    found = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("rest"), udf("text").alias("m"))
    flat = found.select("rest", "m.*").withColumn("failed_rules", _bits(rules))
    return flat.select(*[F.col("rest")[c].alias(c) for c in rest], *MEASURES, "failed_rules")


def _bits(rules: Mapping[str, str]) -> Column:
    bits = F.lit(0).cast("bigint")
    for k, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def mask(chosen: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the chosen rules."""
    return sum(1 << list(rules).index(name) for name in chosen)


def passes(chosen: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the chosen rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(chosen, rules))) == 0


def ablation(entries: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
             rules: Mapping[str, str] = RULES) -> DataFrame:
    """What every rule does in every policy: (policy, rule, failed, regained).

    ``failed`` documents fail the rule; ``regained`` of them would be kept if
    the policy had all its rules but this one. Only one row per combination of
    failure bits is aggregated, whatever the number of documents.
    """
    combinations = entries.groupBy("failed_rules").agg(F.count("*").alias("n"))
    uses = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"),
                              F.lit(mask(chosen, rules)).cast("bigint").alias("all"),
                              F.lit(mask([r], rules)).cast("bigint").alias("one"))
                     for p, chosen in policies.items() for r in chosen])
    failing = F.col("failed_rules").bitwiseAND(F.col("use.one")) != 0
    alone = F.col("failed_rules").bitwiseAND(F.col("use.all")) == F.col("use.one")
    return (combinations.select("failed_rules", "n", F.explode(uses).alias("use"))
            .groupBy("use.policy", "use.rule")
            .agg(F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("regained")))


def run_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and current policy."""
    entries = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["v1"]).alias("kept"),
        "n_lines", "n_upper_words", "n_letter_words", "failed_rules")
