"""Find secrets in texts: known shapes by pattern, and unknown ones by how random they look.

Patterns find assignments (``token = "..."``), access key ids and long hexadecimal
strings.  Any other long run of encoding characters goes through a battery of
randomness tests in the alphabet of its inferred encoding:

* chi-squared: are all symbols of the alphabet equally frequent?
* runs: does the string switch between the two halves of the alphabet as often as chance?
* serial correlation: does a symbol predict the next one?

A run that fails any test is ordinary text.  A short word can pass them all by luck, so
a run that passes must also be far likelier as a random string than as ordinary text, in
which each character depends on the one before it.  For ordinary text, a likelihood ratio
of r or more has a chance of at most 1/r.  That p-value is judged by the
Benjamini-Hochberg rule within a class of similar lengths, over all runs of the corpus
outside of known shapes, so that the share of false alarms among the reported strings
stays bounded for short and long strings alike.

Everything is built from Spark's own expressions.  No row leaves its partition; only
counts per length class and p-value step are shuffled.

Defined cases: a null text is read as empty and has no spans.  Rows are judged one by
one, so repeated rows and null ids get their own result row.  Other columns of the
input are ignored by ``scan_secrets`` and kept by ``redact_secrets``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.session import materialize

#: Known shapes, in the order in which spans with the same start are listed.
ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

#: Runs of encoding characters that the randomness tests look at.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: How rare each letter is after a, b, ... z and at the start of a word, over English,
#: German, French and Spanish text: -log2 of its share in quarters, as a base-36 digit.
LETTER_PAIRS = (
    "modimvqsftuinansseddartvtv nspq7nuunlu8uu9tuqqtjuuugu msosftv5avrfvvduvrukgvvvuv "
    "fpur4vumcvwpvnavwpkkjuqvtw fpkhirqqgtuhm9mppacjlqsotk gjgjelnmgrnirq9nrejdknrrqm "
    "8lru7tpfgusmthirukiilsputr blmv6vqkgvqlonfnpkkemmqvvq jofp8qpuosvml9cqpkidrpvvwu "
    "8lllalllllllllilllklklllll lppo2oppjppmpooopojoopoppp cuqp8tuw9uvbsvivusmpnvvwcw "
    "gqtu5vuq7vvtptcivrpopvvvuv flhddudnjrqkmogookh9mosvrr npmnphqvhrupl5qpsddncsrvvv "
    "6vvuj9vuevvjuvbpvjnonvvvkv qqqqqqqqqqqoqqqqqppp1qqqqq bklq6ummhsomnniosfihnorwrp "
    "ipbpdupehpvnmriqpmk7dttwsv cpqv9vsabvsqtsjotdmkqrsvqg ijnr7prmjwsjnajmtihgtrqfwt "
    "gsss4srs7sssrsfsssrsssssss errqmrr4brrqrocrropqrrorqr 6pgpeppnippllpgflhpfpmpnpp "
    "elggdqpkiqqkoiaiqjedpqmqqq elimbpmogmmmkpiomlml7mppnn elffbonmhssgliekmjidknovur "
).split()

#: Chance that a small letter, capital, digit or separator follows each of these four.
KIND_PAIRS = (
    (0.86, 0.05, 0.03, 0.06),
    (0.50, 0.40, 0.04, 0.06),
    (0.10, 0.10, 0.65, 0.15),
    (0.50, 0.20, 0.20, 0.10),
)

#: A test rejects randomness beyond this many standard deviations.
REJECT_AT = 3.0

#: p-values are counted in steps of a tenth of a decade, up to 10**-40.
STEPS = 400
BLOCK = 256


def _rarity_in_text() -> list[int]:
    """For each pair of ``SYMBOLS``, -log2 of the second one's chance after the first in
    ordinary text, in quarters.  Rounded down, so that text never looks rarer than it is."""
    kind = lambda c: 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
    place = lambda c: ord(c.lower()) - ord("a") if c.isalpha() else 26
    quarters = lambda share: math.floor(-4 * math.log2(share))

    def rarity(a: str, b: str) -> int:
        among = int(LETTER_PAIRS[place(a)][place(b)], 36) if b.isalpha() else quarters(0.1 if b.isdigit() else 0.5)
        return quarters(KIND_PAIRS[kind(a)][kind(b)]) + among

    return [rarity(a, b) for a in SYMBOLS for b in SYMBOLS]


#: As text, which Spark turns into one constant array.
RARITY = ",".join(map(str, _rarity_in_text()))


def _running_total(values: Column) -> Column:
    """Sums of all values before each one.  Works in blocks, so that a text with very
    many matches doesn't copy an ever longer array for each of them."""
    last = lambda a: F.element_at(a, -1)
    grow = lambda items, start: F.slice(
        F.aggregate(items, F.array(start), lambda acc, x: F.concat(acc, F.array(last(acc) + x))),
        F.lit(1),
        F.size(items),
    )
    zero = F.lit(0).cast("long")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)),
    )
    sums = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda acc, x: acc + x))
    return F.flatten(F.zip_with(blocks, grow(sums, zero), grow))


def _with_matches(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add the pattern's non-overlapping matches as an array of (start, end, found)."""
    found, gaps, starts = f"{name}_found", f"{name}_gaps", f"{name}_starts"
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    length = lambda c: F.char_length(c).cast("long")
    df = df.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    df = df.withColumn(
        gaps,
        F.when(F.size(found) > 0, F.transform(F.split("text", pattern, -1), length)),
    )
    df = df.withColumn(
        starts,
        F.when(
            F.size(found) > 0,
            _running_total(
                F.zip_with(
                    F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, s: gap + length(s)
                )
            ),
        ),
    )
    spans = F.zip_with(
        F.zip_with(starts, F.slice(gaps, F.lit(1), F.size(found)), lambda a, b: a + b),
        found,
        lambda start, s: F.struct(
            start.alias("start"), (start + length(s)).alias("end"), s.alias("found")
        ),
    )
    return df.withColumn(name, F.coalesce(F.when(F.size(found) > 0, spans), none)).drop(
        found, gaps, starts
    )


def randomness(text: Column) -> Column:
    """Judge a run of encoding characters: (length_class, step), the step being the
    p-value against ordinary text in tenths of a decade, 0 if a test of randomness
    fails."""
    rarity = F.split(F.lit(RARITY), ",").cast("array<int>")
    s = F.translate(text, "-_", "+/")
    alphabet = (
        F.when(s.rlike("^[0-9]+$"), "0123456789")
        .when(s.rlike("^[0-9a-f]+$"), "0123456789abcdef")
        .when(s.rlike("^[0-9A-F]+$"), "0123456789ABCDEF")
        .when(s.rlike("^[A-Z2-7]+$"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
        .when(s.rlike("^[0-9a-z]+$"), "0123456789abcdefghijklmnopqrstuvwxyz")
        .otherwise(SYMBOLS)
    )
    symbols = F.filter(F.split(s, "", -1), lambda c: c != "")
    given = F.struct(s.alias("s"), alphabet.alias("alphabet"), symbols.alias("symbols"))

    def counted(x: Column) -> Column:
        n = F.size(x.symbols).cast("double")
        squares = F.aggregate(
            F.array_distinct(x.symbols),
            F.lit(0.0),
            lambda acc, c: acc + F.pow(n - F.char_length(F.replace(x.s, c, F.lit(""))), F.lit(2.0)),
        )
        codes = F.transform(x.symbols, lambda c: (F.instr(x.alphabet, c) - 1).cast("double"))
        return F.struct(
            n.alias("n"),
            F.char_length(x.alphabet).cast("double").alias("k"),
            squares.alias("squares"),
            codes.alias("codes"),
            F.transform(x.symbols, lambda c: F.instr(F.lit(SYMBOLS), c) - 1).alias("places"),
        )

    def scanned(x: Column) -> Column:
        middle = (x.k - 1) / 2
        zero = F.lit(0.0)
        ends = F.aggregate(
            x.codes,
            F.struct(F.lit(None).cast("double").alias("last"), zero.alias("turns"), zero.alias("r")),
            lambda acc, v: F.struct(
                (v - middle).alias("last"),
                (
                    acc.turns
                    + F.when((acc["last"] > 0) != ((v - middle) > 0), F.lit(1.0)).otherwise(0.0)
                ).alias("turns"),
                (acc.r + F.coalesce(acc["last"] * (v - middle), zero)).alias("r"),
            ),
        )
        # A run starts like a word after a separator, the last symbol.
        text = F.aggregate(
            x.places,
            F.struct(F.lit(len(SYMBOLS) - 1).alias("last"), F.lit(0).cast("long").alias("quarters")),
            lambda acc, v: F.struct(
                v.alias("last"),
                (acc.quarters + rarity[acc["last"] * len(SYMBOLS) + v]).alias("quarters"),
            ),
        )
        return F.struct(
            x.n.alias("n"),
            x.k.alias("k"),
            x.squares.alias("squares"),
            (text.quarters / 4).alias("text_bits"),
            ends.turns.alias("turns"),
            ends.r.alias("r"),
        )

    def judged(x: Column) -> Column:
        n, k = x.n, x.k
        uniform = (k / n * x.squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        turns = (x.turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = x.r / (F.sqrt(n - 1) * (k * k - 1) / 12)
        # The alphabet was chosen among six to fit the run.
        bits = x.text_bits - n * F.log2(k) - math.log2(6)
        step = F.least(F.lit(STEPS), F.greatest(F.lit(0), F.floor(10 * math.log10(2) * bits))).cast("int")
        passed = (
            (k > 10)
            & (uniform < REJECT_AT)
            & (F.abs(turns) < REJECT_AT)
            & (F.abs(serial) < REJECT_AT)
        )
        return F.struct(
            F.floor(F.log2(n)).cast("int").alias("length_class"),
            F.when(passed, step).otherwise(0).alias("step"),
        )

    one = F.array(given)
    for stage in (counted, scanned, judged):
        one = F.transform(one, stage)
    return F.element_at(one, 1)


def _accepted_steps(runs: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class, the smallest step at which at most ``false_share`` of the
    reported runs are expected to be ordinary text.  One small row per class."""
    counts = runs.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    steps = counts.groupBy("length_class").agg(
        F.sum("n").alias("tests"),
        F.collect_list(F.struct("step", "n")).alias("steps"),
    )
    reported = lambda s: F.aggregate(
        F.filter("steps", lambda x: x.step >= s.step), F.lit(0).cast("long"), lambda a, x: a + x.n
    )
    fine = F.filter(
        "steps",
        lambda s: (s.step > 0)
        & (F.pow(F.lit(10.0), -s.step / 10) * F.col("tests") <= false_share * reported(s)),
    )
    rows = steps.select("length_class", F.array_min(F.transform(fine, lambda s: s.step)).alias("at"))
    return {r.length_class: r["at"] for r in rows.collect() if r["at"] is not None}


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s.start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s.end.alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def known_shapes(docs: DataFrame) -> DataFrame:
    """Add the arrays ``assign``, ``access`` and ``hex`` of (start, end, found) to rows
    with a ``text``."""
    found = _with_matches(docs, "assign", ASSIGN)
    found = _with_matches(found, "access", ACCESS)
    found = _with_matches(found, "hex", HEX.replace("+", "{%d,}" % MIN_HEX))
    assigned = lambda s: F.char_length(F.regexp_extract(s.found, ASSIGN, 2)) >= MIN_ASSIGNED
    return found.withColumns(
        {
            "assign": F.filter("assign", assigned),
            "access": F.filter("access", lambda s: F.char_length(s.found) >= MIN_ACCESS),
        }
    )


def _touches(spans: Column, s: Column) -> Column:
    """Whether ``s`` overlaps one of ``spans``, which are sorted and apart from each other.
    Halves the range in each step, so that long lists of both take little time."""
    middle = lambda acc: F.shiftright(acc.low + acc.high, 1)
    before = lambda acc: F.coalesce(F.get(spans, middle(acc)).start < s.end, F.lit(False))
    found = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1.0)).cast("int")),
        F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")),
        lambda acc, _: F.struct(
            F.when((acc.low < acc.high) & before(acc), middle(acc) + 1).otherwise(acc.low).alias("low"),
            F.when((acc.low < acc.high) & ~before(acc), middle(acc)).otherwise(acc.high).alias("high"),
        ),
        lambda acc: acc.low,
    )
    return F.coalesce(F.get(spans, found - 1).end > s.start, F.lit(False))


def _with_runs(texts: DataFrame) -> DataFrame:
    """Add the known shapes as ``base``, and as ``runs`` the runs of encoding characters
    outside of them with their verdicts."""
    found = _with_matches(known_shapes(texts), "random", RUN)
    apart = lambda s: ~(_touches(F.col("assign"), s) | _touches(F.col("access"), s) | _touches(F.col("hex"), s))
    runs = F.transform(
        F.filter("random", apart),
        lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), randomness(s.found).alias("verdict")
        ),
    )
    base = F.array_sort(F.concat(*(_labelled(k, F.col(k)) for k in KINDS[:3])))
    return found.withColumns({"base": base, "runs": runs}).drop(*KINDS)


def _all_spans(limits: dict[int, int]) -> Column:
    """The known shapes, and the runs that reach the step for their length."""
    if not limits:
        return F.col("base")
    least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
    passed = F.filter("runs", lambda s: s.verdict.step >= least[s.verdict.length_class])
    return F.array_sort(F.concat("base", _labelled("random", passed)))


def _limits(found: DataFrame, false_share: float) -> dict[int, int]:
    verdicts = found.select(F.explode("runs.verdict").alias("v"))
    return _accepted_steps(verdicts.select("v.length_class", "v.step"), false_share)


def scan_secrets(docs: DataFrame, keys: list[str], false_share: float = 0.01) -> DataFrame:
    """Per row of ``docs`` (with a ``text``), its ``keys`` and two sorted arrays of
    (start, rank, end, kind): ``base`` holds the known shapes, ``spans`` also the
    random-looking strings outside of them.  Positions count code points; the end is
    exclusive."""
    texts = docs.select(*keys, F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(_with_runs(texts).select(*keys, "base", "runs"), "secret-spans")
    return found.select(*keys, "base", _all_spans(_limits(found, false_share)).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null.  The
    texts are read twice, but they don't leave their partition."""
    runs = materialize(_with_runs(docs.select("text")).select("runs"), "encoded-runs")
    # Other columns wait in a struct, where their names can't clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    spans = _all_spans(_limits(runs, false_share))
    found = _with_runs(rows).select("row", "text", spans.alias("spans"))

    def cut(acc: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), (acc.at + 1).cast("int"), (s.start - acc.at).cast("int"))
        return F.struct(
            F.greatest(acc.at, s.end).alias("at"),
            F.when(s.start >= acc.at, F.concat(acc.parts, F.array(before, F.lit(mark))))
            .otherwise(acc.parts)
            .alias("parts"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda acc: F.concat(F.array_join(acc.parts, ""), F.col("text").substr(acc.at.cast("int") + 1, F.lit(2**31 - 1)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, rest)).otherwise(F.col("text"))
    found = found.select("row", clean.alias("clean"))
    return found.select(*(F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of known shapes, a digest of them, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scan_secrets(docs, ["doc_id"])
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
