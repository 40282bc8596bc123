"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Each rule has a pattern, a check of what it matched (Luhn digit, mod-97 remainder, ranges
and digit counts) and words that make the find more likely when they stand close by. Spans
whose score reaches the wanted level are returned. E-mail and IP addresses, card numbers and
international phone numbers reach it by their check alone; bank accounts do so by their
remainder, while local phone and identity numbers need a context word.

A rule's spans never overlap each other; spans of different rules may. Everything is built
from DataFrame functions and each row is handled alone, so no row moves between machines:
rows that share an id, null ids, copies and very long texts need no special care. A null or
empty text has no spans. Work grows in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A span with this score or more is personal data.
SURE = 0.5
# Characters of the text around a find in which context words count.
NEARBY = 60
# Finds of a text that are numbered in one go; longer lists are cut into blocks of this size.
BLOCK = 64


@dataclass(frozen=True)
class Rule:
    """What a kind of personal data looks like, and how sure a confirmed match is."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    # Text without this piece cannot match, which is far quicker to see.
    needs: str = ""


def digits(found: Column) -> Column:
    return F.translate(found, " +().-", "")


def mod_97(found: Column) -> Column:
    """Whether an account number leaves 1 when its moved and spelled-out digits are divided by 97."""
    compact = F.translate(found, " ", "")
    moved = F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), "")
    value = lambda c: F.when(F.ascii(c) < 65, F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(moved, F.lit(0), lambda left, c: (left * F.when(F.ascii(c) < 65, 10).otherwise(100) + value(c)) % 97) == 1


# Possessive loops and the look-behinds keep the work on long runs of letters or digits in
# proportion to their length; they match what plain greedy loops would. Look-behinds follow
# the first character, because most places of a text already fail there.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.9,
        r"e-?mail|correo|courriel|contact",
        "@",
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.right(F.concat(F.lit("00"), part), F.lit(3)) <= "255")),
        0.7,
        r"\bip\b|address|adresse|host|server",
        ".",
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        lambda found: F.length(digits(found)).between(14, 19) & F.call_function("luhn_check", digits(found)),
        0.8,
        r"card|visa|credit|karte|tarjeta|carte",
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(digits(found)).between(10, 15),
        0.7,
        r"phone|mobile|\btel\b|\bcall\b|telefon",
        "+",
    ),
    Rule(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z0-9]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z0-9]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod_97,
        0.9,
        r"iban|account|konto|cuenta|compte",
    ),
    Rule(
        "local_phone",
        r"[(0-9](?<![0-9+().-].)(?<![0-9+] .)(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        lambda found: F.lit(True),
        0.3,
        r"phone|mobile|\btel\b|\bcall\b|telefon",
    ),
    Rule(
        "identity_number",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike(r"^(?:000|666|9)|-00-|-0000$"),
        0.3,
        r"\bssn\b|social security|identity|\bid\b",
    ),
)
# What a context word adds to a score.
CONTEXT = 0.3

SPAN = "struct<start: bigint, rule: int, kind: string, end: bigint, score: double>"


def sums_before(values: Column) -> Column:
    """For each number of an array, the sum of all numbers before it.

    Growing an array copies it, so long ones are summed in blocks.
    """

    def scan(numbers: Column, first: Column) -> Column:
        start = F.struct(first.cast("bigint").alias("sum"), F.array().cast("array<bigint>").alias("sums"))
        step = lambda so_far, x: F.struct((so_far["sum"] + x).alias("sum"), F.array_append(so_far["sums"], so_far["sum"]).alias("sums"))
        return F.aggregate(numbers, start, step, lambda so_far: so_far["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda a, b: a + b))
    return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))


def with_spans(rows: DataFrame, place: int, rule: Rule) -> DataFrame:
    """Add a column named after the rule: its confirmed spans in ``text``, with scores."""
    may = F.contains("text", F.lit(rule.needs)) if rule.needs else F.lit(True)
    rows = rows.withColumn("hits", F.when(may, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))
    # What stands between the hits gives their places and their context.
    rows = rows.withColumn("gaps", F.when(F.size("hits") > 0, F.split("text", rule.pattern, -1)))
    lengths = F.zip_with(F.slice("gaps", 1, F.size("hits")), "hits", lambda gap, hit: (F.char_length(gap) + F.char_length(hit)).cast("bigint"))
    # A column of its own, so that the lengths are worked out once and not for every block.
    rows = rows.withColumn("lengths", F.when(F.size("hits") > 0, lengths)).withColumn("before", F.when(F.size("hits") > 0, sums_before(F.col("lengths"))))

    def span(hit: Column, i: Column) -> Column:
        gap, after = F.get("gaps", i), F.get("gaps", i + 1)
        start = F.get("before", i) + F.char_length(gap)
        near = F.concat(F.right(gap, F.lit(NEARBY)), F.lit(" "), F.left(after, F.lit(NEARBY))).rlike(f"(?i){rule.context}")
        score = F.when(near, min(1.0, rule.score + CONTEXT)).otherwise(rule.score)
        return F.when(rule.confirms(hit), F.struct(start.alias("start"), F.lit(place).alias("rule"), F.lit(rule.kind).alias("kind"), (start + F.char_length(hit)).alias("end"), score.alias("score")).cast(SPAN))

    found = F.filter(F.transform("hits", span), lambda s: s.isNotNull() & (s["score"] >= SURE))
    return rows.withColumn(rule.kind, F.coalesce(F.when(F.size("hits") > 0, found), F.array().cast(f"array<{SPAN}>"))).drop("hits", "gaps", "lengths", "before")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc, spans), one for each row of ``docs``.

    A span is (start, rule, kind, end, score) with places in code points, end exclusive.
    Spans are sorted by start, then in the order of the rules.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    for place, rule in enumerate(RULES):
        rows = with_spans(rows, place, rule)
    return rows.select("doc", F.array_sort(F.concat(*[rule.kind for rule in RULES])).alias("spans"))
