"""Secrets in texts: known forms, and strings that look random.

Passwords assigned to a name, access key ids and long hexadecimal strings have
a fixed form. Other keys are found by a battery of randomness tests on long
tokens: is the use of the alphabet of the inferred encoding uniform, are there
as many runs as in random order, and do neighbours correlate? A token that is
not random fails one of them. The false-discovery rate of these failures is
held within each length class over the whole corpus, as short tokens are harder
to tell from random ones. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.spans import add_matches

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
#: Secrets of a fixed form. The bounds keep a pattern from reading a run of letters twice.
FORMS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
#: Tokens to test: long runs of the characters that encoded keys consist of.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Shortest value of an assignment.
LEAST_VALUE = 6
#: Alphabets by encoding, the narrowest of each kind first.
ENCODINGS = {
    "lower letters": "abcdefghijklmnopqrstuvwxyz",
    "upper letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64 url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Shortest token that is compared with letters alone. In shorter ones the digits may be missing by chance, and long words look random.
LEAST_LETTERS = 40
#: Random bits that a token must be able to hold.
LEAST_BITS = 80
#: Share of random tokens among those that the tests reject, at most.
FALSE_DISCOVERIES = 0.05
#: Steps of the logarithm of a p-value in the corpus-wide table of p-values.
P_STEPS = 20


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)), F.lit(-600.0))))


def randomness(token: Column) -> Column:
    """p-value of a token being drawn at random from its encoding's alphabet.

    The smallest p-value of the three tests, times three. Null if the token
    fits no encoding or cannot hold enough random bits.
    """
    plain = F.rtrim(token, F.lit("="))

    def fits(letters: str) -> Column:
        least = LEAST_LETTERS if letters.isalpha() else 0
        return (F.length(plain) >= least) & (F.length(F.translate(plain, letters, "")) == 0)

    alphabet = F.coalesce(*(F.when(fits(letters), F.lit(letters)) for letters in ENCODINGS.values()))

    def sized(x: Column) -> Column:
        return F.struct(
            F.transform(F.split(x["plain"], ""), lambda c: (F.position(c, x["alphabet"]) - 1).cast("double")).alias("codes"),
            F.length(x["alphabet"]).cast("double").alias("letters"),
            F.length(x["plain"]).cast("double").alias("n"),
        )

    # Each step is an array of one, so that its values are computed once and not for every character.
    read = F.array(F.struct(plain.alias("plain"), alphabet.alias("alphabet")))
    return F.element_at(F.transform(F.transform(read, sized), _battery), 1)


def _battery(x: Column) -> Column:
    codes, letters, n = x["codes"], x["letters"], x["n"]

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0))))
    uniformity = (letters / n * squares - n - (letters - 1)) / F.sqrt(2 * (letters - 1) * (n - 1) / n)

    high = F.size(F.filter(codes, lambda c: c >= letters / 2)).cast("double")
    changes = F.size(F.filter(pairs, lambda p: (p["a"] >= letters / 2) != (p["b"] >= letters / 2))).cast("double")
    mixed = 2 * high * (n - high)
    spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
    runs = F.abs(changes - mixed / n) / spread

    mean = (letters - 1) / 2
    variance = (letters * letters - 1) / 12
    serial = F.abs(total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))) / (variance * F.sqrt(n - 1))

    smallest = F.least(_tail(uniformity), 2 * _tail(runs), 2 * _tail(serial))
    return F.when(n * F.log2(letters) >= LEAST_BITS, F.least(F.lit(1.0), 3 * smallest))


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token["text"]))).cast("int")


def _p_step(token: Column) -> Column:
    return F.floor(-F.log(F.greatest(token["p"], F.lit(1e-12))) * P_STEPS).cast("int")


def rejection_limits(tokens: DataFrame) -> dict[int, int]:
    """For each length class, the p-value step up to which tokens are rejected as not random.

    ``tokens`` has ``length_class`` and ``p_step``, which falls as p rises. The
    procedure of Benjamini and Hochberg, on counts for each step instead of on
    a sorted list: at most a few hundred rows for each of about 20 classes.
    """
    counts = tokens.groupBy("length_class", "p_step").agg(F.count("*").alias("tokens"))
    smaller = Window.partitionBy("length_class").orderBy(F.desc("p_step"))
    tested = counts.withColumns(
        {"rank": F.sum("tokens").over(smaller), "all": F.sum("tokens").over(Window.partitionBy("length_class"))}
    )
    largest_p = F.exp(-F.col("p_step") / P_STEPS)
    limits = tested.filter(largest_p <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.min("p_step"))
    return dict(map(tuple, limits.collect()))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans ``assign``, ``access``, ``hex`` and ``random`` of every row of ``docs``.

    Spans have ``start`` and ``end`` in characters and their ``text``. Null and
    empty texts have none; repeated rows are searched each for itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = add_matches(texts, "text", FORMS | {"random": TOKEN})
    tested = F.transform("random", lambda s: s.withField("p", randomness(s["text"])))
    spans = found.select(
        "doc_id",
        F.filter("assign", lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 1)) >= LEAST_VALUE).alias("assign"),
        "access",
        "hex",
        F.filter(tested, lambda s: s["p"].isNotNull()).alias("random"),
    )
    spans = stored(spans, "secret-spans")
    tokens = spans.select(F.explode("random").alias("token"))
    limits = rejection_limits(tokens.select(_length_class(F.col("token")).alias("length_class"), _p_step(F.col("token")).alias("p_step")))

    def is_random(token: Column) -> Column:
        rejected = F.lit(False)
        for length_class, least in limits.items():
            rejected = rejected | ((_length_class(token) == length_class) & (_p_step(token) >= least))
        return ~rejected

    return spans.withColumn("random", F.filter("random", is_random))
