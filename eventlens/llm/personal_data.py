"""Personal data in texts: patterns, checksums and context.

Regular expressions propose spans. Validators confirm them: value ranges for
network addresses, the Luhn checksum for payment cards, mod 97 for bank
accounts, digit counts for phone numbers. Each kind has a prior score, a
checksum raises it, and words shortly before the span that name such data
raise it further, also for the spans that follow in the same list. Everything
runs on Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import CONTEXT, add_matches

SCORED = "array<struct<start:int,end:int,text:string,score:double>>"
#: Spans that score less are dropped.
LEAST_SCORE = 0.5
#: What a context word before a span adds to its score.
CONTEXT_BONUS = 0.4


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``check`` takes the matched text."""

    pattern: str
    check: object
    score: float
    context: str


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod97(text: Column) -> Column:
    """Whether an international bank account number passes its mod-97 check."""
    plain = F.regexp_replace(text, "[^A-Z0-9]", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.when(is_digit, (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97).cast("int")

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


#: Characters of a bank account number, and the countries whose numbers have so many.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers as long as their country has them, in groups of four or without spaces."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


#: Possessive quantifiers and the looks behind keep every pattern linear in the
#: length of the text; they do not change what is matched.
KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: F.lit(True),
        0.9,
        r"mail|contact",
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda t: F.forall(F.split(t, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
        & F.forall(F.split(t, r"\."), lambda part: F.right(part, F.lit(9)).cast("int") <= 255),
        0.6,
        r"address|host|server|\bip\b",
    ),
    "card": Kind(
        r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
        lambda t: (F.length(_digits(t)) <= 19) & F.call_function("luhn_check", _digits(t)),
        0.8,
        r"card|visa|credit|payment",
    ),
    "phone": Kind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: F.length(_digits(t)).between(9, 15),
        0.7,
        r"phone|tel|call|mobile|fax",
    ),
    "iban": Kind(
        _account_pattern(),
        mod97,
        0.8,
        r"iban|account|bank",
    ),
    "local_phone": Kind(
        r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
        lambda t: F.lit(True),
        0.3,
        r"phone|tel|call|mobile|fax",
    ),
    "ssn": Kind(
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda t: F.lit(True),
        0.3,
        r"ssn|social security",
    ),
}


def find_personal_data(docs: DataFrame, kinds: dict[str, Kind] = KINDS) -> DataFrame:
    """``doc_id`` and, for each kind, an array of its spans, for every row of ``docs``.

    A span has ``start`` and ``end`` in characters, its ``text`` and a
    ``score``. Null and empty texts have no spans; repeated rows are searched
    each for itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = add_matches(texts, "text", {name: kind.pattern for name, kind in kinds.items()})
    return found.select("doc_id", *(_scored(F.col(name), kind).alias(name) for name, kind in kinds.items()))


def _scored(spans: Column, kind: Kind) -> Column:
    """Spans that pass their check and score enough, with their score in place of the context.

    A span that follows another within the reach of the context belongs to the
    same list, and the words before the list count for it too.
    """

    def step(state: Column, span: Column) -> Column:
        listed = state["named"] & (span["start"] - state["end"] <= CONTEXT)
        named = listed | F.lower(span["before"]).rlike(kind.context)
        score = F.least(F.lit(1.0), kind.score + F.when(named, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0)))
        scored = span.dropFields("before").withField("score", score)
        return F.struct(named.alias("named"), span["end"].alias("end"), F.array_append(state["spans"], scored).alias("spans"))

    valid = F.filter(spans, lambda s: kind.check(s["text"]))
    start = F.struct(F.lit(False).alias("named"), F.lit(0).alias("end"), F.array().cast(SCORED).alias("spans"))
    return F.filter(F.aggregate(valid, start, step, lambda state: state["spans"]), lambda s: s["score"] >= LEAST_SCORE)


