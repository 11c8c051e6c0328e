"""Personal data in whole texts: patterns propose spans, checksums and context decide.

Everything runs as DataFrame functions. ``regexp_extract_all`` returns the matches of a
pattern and ``split`` the text between them, so the lengths of both, added up, give every
match's place, and the last of them before a match are its context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of one step of the running totals that place the matches of a text.
STEP = 128
CONTEXT_CHARS = 40
# Matches of a kind with context are at least so long; it bounds how many stand within one context.
LEAST_MATCH = 11
BASE_SCORE, CONTEXT_SCORE, CHECKSUM_SCORE = 0.4, 0.3, 0.4
MIN_SCORE = 0.7

OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|(?<=0))"
LETTER_VALUES = {chr(ord("A") + i): str(10 + i) for i in range(26)}

# Countries by the length of their account numbers, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them.

    A fixed length keeps a capital word after the number out of it. Countries without a
    known length take the longest run of groups.
    """
    parts = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        parts.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}")
    known = "|".join(IBAN_LENGTHS.values())
    parts.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?+")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(parts)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` has no capturing group and never retries from inside a run that it has
    already refused, so its work follows the text's length. ``needs`` is a character that
    every match holds. ``context`` holds words that raise the score when they stand before
    a match. Kinds that are ``certain`` need no score: a valid match always counts.
    """

    name: str
    pattern: str
    needs: str
    certain: bool = True
    context: str = ""


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    Kind(
        "iban",
        iban_pattern(),
        "",
        certain=False,
        context="iban|account|konto|compte|cuenta|bank",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        certain=False,
        context="ssn|social security|national id|tax id",
    ),
]


def mod_97(text: Column) -> Column:
    """Remainder of an account number by 97, its first four characters moved to the end."""
    moved = F.concat(F.substring(text, 5, 64), F.substring(text, 1, 4))
    digits = moved
    for letter, value in LETTER_VALUES.items():
        digits = F.replace(digits, F.lit(letter), F.lit(value))
    return F.aggregate(
        F.split(digits, ""), F.lit(0), lambda rest, digit: (rest * 10 + F.coalesce(digit.try_cast("int"), F.lit(0))) % 97
    )


def checked(kind: str, match: Column) -> tuple[Column, bool]:
    """Whether a match is valid, and whether a checksum says so."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), False
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False), True
    if kind == "phone":
        return F.length(digits).between(9, 15), False
    if kind == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit(""))) == 1, True
    return F.lit(True), False


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(sizes: Column) -> Column:
    """Sum of the entries before each entry of an array, in steps so that work stays near linear."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda so_far, size: so_far + size)

    def place(sizes: Column, before: Column) -> Column:
        step = lambda i: F.floor(i / STEP).cast("int")
        return F.transform(sizes, lambda _, i: F.get(before, step(i)) + total(F.slice(sizes, step(i) * STEP + 1, i % STEP)))

    def place_by_steps(sizes: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.size(sizes) / STEP).cast("int"))
        sums = F.transform(steps, lambda i: total(F.slice(sizes, i * STEP + 1, STEP)))
        before = bind(sums, lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, 1, i))))
        return bind(before, lambda before: place(sizes, before))

    return bind(sizes, place_by_steps)


def _proposed(kind: Kind) -> Column:
    """Matches of a kind and the text between them; null for a text that cannot hold any."""
    text = F.col("text")
    found = F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
        F.split(text, kind.pattern, -1).alias("between"),
    )
    return F.when(text.contains(kind.needs) if kind.needs else text.rlike("[0-9]{2}|[0-9][\\x20-][0-9]"), found)


def _spans(kind: Kind) -> Column:
    """Accepted spans of one kind as ``(start, rank, kind, end, score)``."""
    matches, between = F.col(f"{kind.name}.matches"), F.col(f"{kind.name}.between")
    # Text and match lengths alternate; a match starts after all earlier ones and the text before it.
    sizes = F.transform(matches, lambda match, i: F.length(match) + F.length(between[i]))
    zipped = F.arrays_zip(matches.alias("match"), between.alias("before"), running_totals(sizes).alias("offset"))

    def text_before(placed: Column, x: Column, i: Column) -> Column:
        # Earlier matches can stand within the context, and the word that counts before them.
        first = F.greatest(i - CONTEXT_CHARS // LEAST_MATCH - 1, F.lit(0))
        earlier = F.transform(F.slice(placed, first + 1, i - first), lambda y: F.concat(F.right(y["before"], F.lit(CONTEXT_CHARS)), y["match"]))
        return F.right(F.concat(F.array_join(earlier, ""), F.right(x["before"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))

    def span(placed: Column, x: Column, i: Column) -> Column:
        valid, by_checksum = checked(kind.name, x["match"])
        context = F.lower(text_before(placed, x, i)).rlike(kind.context) if kind.context else F.lit(False)
        score = F.lit(BASE_SCORE + by_checksum * CHECKSUM_SCORE) + F.when(context, CONTEXT_SCORE).otherwise(0.0)
        start = x["offset"] + F.length(x["before"])
        return F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind.name).alias("kind"),
            (start + F.length(x["match"])).alias("end"),
            F.when(valid, F.lit(1.0) if kind.certain else score).otherwise(0.0).alias("score"),
        )

    spans = bind(F.slice(zipped, 1, F.size(matches)), lambda placed: F.transform(placed, lambda x, i: span(placed, x, i)))
    return F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``, the personal data found in each whole ``text``.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``score``, ordered by start and then by the order of ``KINDS``. E-mail addresses, IP
    addresses, card numbers that pass Luhn and international phone numbers always count.
    Account numbers that pass mod-97 count too, and national ids where a context word
    stands before them. Null and empty texts have no spans.
    """
    own = [c for c in documents.columns if c.lower() != "spans"]
    carried = F.struct(*[F.col(f"`{c}`") for c in own]).alias("row")
    proposed = documents.select(carried, F.coalesce("text", F.lit("")).alias("text"))
    proposed = proposed.select("row", *[_proposed(kind).alias(kind.name) for kind in KINDS])
    per_kind = [F.coalesce(_spans(kind), F.array().cast(SPAN_TYPE)) for kind in KINDS]
    return proposed.select("row", F.array_sort(F.concat(*per_kind)).alias("spans")).select("row.*", "spans")


SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets.

    A span that overlaps the one before it shares that one's label.
    """

    def join(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        overlaps = (F.size(merged) > 0) & (span["start"] < F.try_element_at(merged, F.lit(-1))["end"])
        return F.when(overlaps, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))).otherwise(
            F.concat(merged, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
        )

    empty = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    merged = F.aggregate(spans, empty, join)
    return F.when(F.size(spans) == 0, text).otherwise(bind(merged, lambda merged: _relabel(text, merged)))


def _relabel(text: Column, merged: Column) -> Column:
    def until(span: Column, i: Column) -> Column:
        begin = F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
        return F.concat(F.substring(text, begin + 1, span["start"] - begin), F.lit("<"), span["kind"], F.lit(">"))

    rest = F.substring(text, F.element_at(merged, -1)["end"] + 1, F.length(text))
    return F.concat(F.array_join(F.transform(merged, until), ""), rest)
