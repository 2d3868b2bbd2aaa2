"""Quality rules judged per document and per host, in DataFrame functions alone.

Every text is measured (words, symbols, repeated lines, repeated 8-word windows) and checked against
a few rules. Failures are then counted per host. A host with few documents says little by itself, so
its failure rate is shrunk towards the rate of all hosts with a beta prior, whose strength is fitted
to how much the hosts differ. A host whose shrunk rate of any rule is above ``MAX_RATE`` loses all
its documents; the others lose the documents that fail a base rule.

Defined results: a null text has no words; an empty or very short text fails; documents without a
host are judged by the base rules alone; repeated rows each count and each return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import store

#: Words of a window; a power of two.
WINDOW = 8
MAX_RATE = 0.5
#: Each host's verdict is copied this often, so that the documents of one large host meet it in many tasks.
COPIES = 32

_SPACE = r"[\x20\x09-\x0D]+"
_NO_SYMBOLS = r"[^#*$%&|<>]+"

#: A text fails a rule when its condition holds.
BASE_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def _repeated_words(hashes: Column) -> Column:
    """Words inside a window whose hash occurs twice: sort (hash, place), keep equal neighbours, add up what they cover."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(marked: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            marked,
            start,
            lambda a, i: F.struct((i + WINDOW).alias("end"), (a.n + i + WINDOW - F.greatest(a.end, i)).alias("n")),
            lambda a: a.n,
        )

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda e, i: (F.get(s, i - 1).h.eqNullSafe(e.h)) | (F.get(s, i + 1).h.eqNullSafe(e.h)))
        return covered(F.sort_array(F.transform(same, lambda e: e.i)))

    # transform over a one-element array binds the sorted windows once for all look-ups.
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.get(F.transform(F.array(placed), repeated), F.lit(0)))


def _joined(hashes: str, step: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules read; all are long."""
    text = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, _SPACE), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    # Hashes of single words are joined to pairs, fours and eights; near the end they cover less and go.
    rows, width = rows.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))), 1
    while width < WINDOW:
        rows, width = rows.withColumn("_hashes", _joined("_hashes", width)), 2 * width
    rows = rows.withColumn("_windows", F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, _NO_SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
    }
    return rows.withColumns({n: m.cast("long") for n, m in measures.items()}).drop("_words", "_lines", "_hashes", "_windows")


def beta_prior(hosts: DataFrame, failed: str) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, from their weighted mean and variance.

    The part of the variance that drawing documents explains is taken off first. Hosts that differ
    no more than that get a very strong prior, which gives all of them the common rate.
    """
    n, f = F.col("n_docs"), F.col(failed)
    total, fails, squares, sizes, count = hosts.agg(F.sum(n), F.sum(f), F.sum(f * f / n), F.sum(n.cast("double") * n), F.count("*")).first()
    if not total:
        return 1.0, 1.0
    mean = fails / total
    chance = (count - 1) / total
    spread = mean * (1 - mean) * (1 - sizes / total**2 - chance)
    share = (squares / total - mean**2 - mean * (1 - mean) * chance) / spread if spread > 0 else 0.0
    strength = 1 / min(max(share, 1e-9), 1.0) - 1
    return mean * strength, (1 - mean) * strength


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """Per host: its documents, its shrunk failure rate of each rule, and whether its documents stay."""
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = store(measured.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n_docs"), *fails), "hosts")
    rates = {}
    for name in HOST_RULES:
        a, b = beta_prior(hosts, name)
        rates[f"{name}_rate"] = (F.col(name) + a) / (F.col("n_docs") + a + b)
    return hosts.select(host, "n_docs", *[r.alias(n) for n, r in rates.items()], (F.greatest(*rates.values()) <= MAX_RATE).alias("host_kept"))


def host_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document: its measures, ``base_failed``, ``kept`` and the verdict on its host."""
    base = F.greatest(*[F.expr(rule) for rule in BASE_RULES.values()])
    rows = measure_texts(docs.select("doc_id", F.col(host).alias("host"), F.col("text")))
    rows = store(rows.drop("text").withColumn("base_failed", base), "measured")
    verdicts = host_verdicts(rows, "host").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    judged = rows.withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int")).join(verdicts, ["host", "copy"], "left")
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host",
        *[f"{name}_rate" for name in HOST_RULES],
    )
