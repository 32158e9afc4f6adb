"""Rule-based quality filtering with a ledger of rule results.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so policies can be changed, versioned and compared without reading texts again:
a policy is a bit mask, and what each rule costs follows from counts per distinct bit set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document fails where the SQL condition `fails` on its measurements is true."""

    name: str
    fails: str


# The order fixes each rule's bit: add new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("mostly_capitals", "2 * n_capitals > word_chars"),
    Rule("many_exclamations", "5 * n_exclamations > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that a kept document must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        if unknown := set(self.rules) - {r.name for r in rules}:
            raise ValueError(f"unknown rules: {sorted(unknown)}")
        return sum(1 << i for i, r in enumerate(rules) if r.name in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def rule_ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Adds `measurements` (a struct) and `failed_rules` (a long with a bit per failed rule).

    Whole texts are measured; a null text counts as empty and fails `too_few_words` only.
    Other columns pass through, and rows stay as they are, repeated ones included.
    """
    others = [c for c in documents.columns if c not in ("measurements", "failed_rules")]
    rows = documents.select(F.struct(*others).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumns({
        "words": F.filter(F.split("text", BLANKS), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != ""),
    })
    # Hashes of four words, at the first of them. A text that repeats eight words repeats four,
    # so most texts are done here; the others join neighbouring hashes to those of eight words.
    word = lambda i: F.get(F.col("words"), i)
    rows = rows.withColumn("fours", F.transform("words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2), word(i + 3))))
    rows = rows.withColumn("windows", F.when(
        F.size(F.array_distinct("fours")) < F.size("fours"),
        F.slice(F.transform("fours", lambda h, i: F.struct(
            F.xxhash64(h, F.get(F.col("fours"), i + WINDOW // 2)).alias("hash"), i.alias("at"))),
            1, F.greatest(F.size("fours") - (WINDOW - 1), F.lit(0)))))
    # Sorting by hash makes equal windows neighbours.
    rows = rows.withColumn("sorted", F.sort_array("windows"))
    neighbour = lambda i: F.get(F.col("sorted"), i)["hash"]
    rows = rows.withColumn("repeats", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: x["hash"].eqNullSafe(neighbour(i - 1)) | x["hash"].eqNullSafe(neighbour(i + 1))),
        lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("repeats", lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(F.col("repeats"), i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    # Spark moves filters below a projection by repeating its expressions, here once per word.
    # It does not move them below a generator, so callers can filter on the results.
    rows = rows.select("row", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _occurrences(F.col("text"), CAPITALS).cast("long").alias("n_capitals"),
        _occurrences(F.col("text"), "!").cast("long").alias("n_exclamations"),
    ))).alias("measurements"))
    measured = rows.select("row", "measurements", "measurements.*")
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select("row.*", "measurements", failed.alias("failed_rules"))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does: documents failing it, and failing it alone.

    The latter would come back if the rule were dropped. Rows are first counted per distinct
    bit set, of which there are few, and no text is read.
    """
    mask = policy.mask(rules)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    named = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, r in enumerate(rules) if r.name in policy.rules])).alias("r")
    return (counts.select("bits", "count", named).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_alone"))
        .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"),
                "rule", "failing", "failing_alone"))
