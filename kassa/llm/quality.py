"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over a single row, so documents are judged
where they are read; nothing is shuffled and no text leaves the JVM.

A null text counts as an empty one. Extra columns pass through, except that a
result column replaces an input column of its name. Repeated rows are judged
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.frames import WORD, read_table, word_array

WINDOW_WORDS = 5

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it for as with was on are by be this at or from an "
    "der die das und ist von mit zu den ein eine nicht auf im dem für "
    "le la les de des du et en un une que qui dans pour par sur est "
    "el los las del y a por con se su para como"
).split()

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Threshold:
    """Reject a document whose ``measure`` (an SQL expression) is outside [low, high]."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def fails(self) -> str:
        tests = []
        if self.low is not None:
            tests.append(f"({self.measure}) < {self.low}")
        if self.high is not None:
            tests.append(f"({self.measure}) > {self.high}")
        return "(" + " OR ".join(tests) + ")"


# What every kept document must satisfy. The measures are exact counts, so the
# comparisons are made on whole numbers.
BASE_RULES = (
    Threshold("too_few_words", "n_words", low=10),
    Threshold("repeated_words", "100 * n_repeat_words - 20 * n_words", high=0),
)

# Ratios that tell prose from symbol noise, tables of single words, shouting and
# repeated lines. One repeated line is forgiven and one stop word is granted, so
# that chance does not reject short texts.
RATIO_RULES = (
    Threshold("word_length", "word_chars / greatest(n_words, 1)", low=3, high=10),
    Threshold("symbols", "n_symbols / greatest(n_words, 1)", high=0.1),
    Threshold("duplicate_lines", "(n_dup_lines - 1) / greatest(n_lines, 1)", high=0.3),
    Threshold("stop_words", "(n_stop_words + 1) / greatest(n_words, 1)", low=0.05),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``MEASURES`` to each row.

    ``n_repeat_words`` counts the words inside five-word windows that occur twice
    or more in the text. Each window becomes one number, its hash above its
    position; after sorting, equal windows are neighbours, so a text of n words
    costs n log n whatever it repeats.
    """
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    size = WINDOW_WORDS
    window = ", ".join(f"get(hashes, i + {k})" for k in range(size))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in MEASURES]
    return (
        docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select(
            "row",
            F.expr(word_array("text")).alias("words"),
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
            (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        )
        .selectExpr(
            "row", "n_symbols",
            "size(words) AS n", "length(bin(size(words))) AS bits",
            "length(array_join(words, '')) AS word_chars",
            "size(lines) AS n_lines",
            "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
            f"size(filter(words, w -> w IN ({stop}))) AS n_stop_words",
            "transform(words, w -> xxhash64(w)) AS hashes",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN n < {size} THEN array() ELSE sort_array(transform(sequence(0, n - {size}),
                i -> shiftleft(xxhash64({window}), bits) | cast(i AS bigint))) END AS windows""",
        )
        .selectExpr(
            "*",
            """array_distinct(flatten(filter(
                zip_with(windows, slice(windows, 2, size(windows)),
                    (a, b) -> CASE WHEN shiftrightunsigned(a ^ b, bits) = 0 THEN array(a, b) END),
                pair -> pair IS NOT NULL))) AS repeated""",
        )
        .select(
            *kept,
            *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stop_words")),
            F.col("n").cast("long").alias("n_words"),
            F.expr(f"""aggregate(
                sort_array(transform(repeated, w -> w & (shiftleft(1L, bits) - 1))),
                named_struct('n', 0L, 'upto', 0L),
                (a, p) -> named_struct('n', a.n + p + {size} - greatest(a.upto, p), 'upto', p + {size}),
                a -> a.n)""").alias("n_repeat_words"),
        )
    )


def judged(
    docs: DataFrame,
    text_col: str = "text",
    base: tuple[Threshold, ...] = BASE_RULES,
    ratios: tuple[Threshold, ...] = RATIO_RULES,
) -> DataFrame:
    """Add the measures, the verdicts and the names of the rules each row broke."""
    failed = ", ".join(f"CASE WHEN {t.fails()} THEN '{t.name}' END" for t in (*base, *ratios))
    result = ("base_failed", "kept", "broken_rules")
    return (
        measured(docs.drop(*result), text_col)
        .withColumn("base_failed", F.expr(" OR ".join(t.fails() for t in base)))
        .withColumn("broken_rules", F.expr(f"array_compact(array({failed}))"))
        .withColumn("kept", F.size("broken_rules") == 0)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words", "broken_rules",
    )
