r"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Patterns find e-mail addresses, IPv4 addresses, card numbers, phone numbers,
bank accounts (IBAN) and social security numbers. Card numbers must pass the
Luhn check, bank accounts the remainder of 1 modulo 97. Words such as "card"
or "call" close to a span raise its score. The first four kinds are always
reported; bank accounts and social security numbers only from a score of
``MIN_SCORE``.

The patterns are written so that no text makes them backtrack: each run of
characters is taken as a whole, and a match starts at the start of a run or
where the last match ended (``\G``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents

MIN_SCORE = 0.6
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: a cheap test of the text, its pattern, score and context words."""

    name: str
    needs: str
    pattern: str
    score: float
    context: str


BASE_KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|debit|payment"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", 0.7, "iban|account|bank|transfer"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security"),
)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right is doubled."""
    def add(total: Column, digit: Column, place: Column) -> Column:
        twice = digit * 2
        return total + F.when(place % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(each, F.lit(0), lambda total, x: add(total, x["d"], x["i"])) % 10 == 0


def _mod97(found: Column) -> Column:
    """Whether an IBAN, its first four characters moved to the end and letters read as 10 to 35, is 1 modulo 97."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = F.aggregate(moved, F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return value % 97 == 1


def _valid(kind: str, found: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    size = F.length(_digits(found))
    return {
        "ip": lambda: F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": lambda: F.when(size.between(14, 19), _luhn(_digits(found))).otherwise(False),
        "phone": lambda: size.between(10, 15),
        "iban": lambda: _mod97(found),
        "ssn": lambda: ~found.rlike("^(?:000|666|9)|-00-|-0000$"),
    }.get(kind, lambda: F.lit(True))()


def _ends(lengths: Column) -> Column:
    """Running totals of an array, in chunks so that long arrays are not copied per element."""
    chunk = 256
    sums = lambda xs: F.aggregate(xs, F.array(F.lit(0).cast("long")), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / chunk).cast("int")), lambda c: sums(F.slice(lengths, c * chunk + 1, chunk)))
    # A chunk's totals start at 0; its last one is the length of the chunk.
    joined = F.aggregate(
        chunks, F.struct(F.lit(0).cast("long").alias("base"), F.array().cast("array<array<bigint>>").alias("parts")),
        lambda acc, c: F.struct((acc["base"] + F.element_at(c, -1)).alias("base"),
                                F.concat(acc["parts"], F.array(F.transform(F.slice(c, 2, chunk), lambda x: x + acc["base"]))).alias("parts")))
    return F.flatten(joined["parts"])


_SPANS = "array<struct<start:bigint,kind_no:int,kind:string,end:bigint,text:string,score:double>>"


def _entities(kind: Kind, number: int) -> Column:
    """The valid spans of one kind, from what its pattern found, the text between, and where each span ends."""
    found, gaps, ends = (F.col(f"{part}_{kind.name}") for part in ("found", "gaps", "ends"))

    def entity(text: Column, i: Column) -> Column:
        around = F.lower(F.concat(F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))))
        score = F.when(around.rlike(rf"\b(?:{kind.context})"), min(kind.score + 0.3, 1.0)).otherwise(kind.score)
        return F.struct((ends[i] - F.length(text)).alias("start"), F.lit(number).alias("kind_no"), F.lit(kind.name).alias("kind"),
                        ends[i].alias("end"), text.alias("text"), score.alias("score"))

    least = 0.0 if kind in BASE_KINDS else MIN_SCORE
    valid = F.filter(F.transform(found, entity), lambda e: _valid(kind.name, e["text"]) & (e["score"] >= least))
    return F.when(F.size(found) > 0, valid).otherwise(F.array()).cast(_SPANS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``entities``, the spans of personal data of each text, by start and kind.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. An entity
    has ``start`` and ``end`` in code points (end exclusive), ``kind``,
    ``kind_no`` (its place in the order of kinds), ``text`` and ``score``. A
    null text has none. Rows that repeat an id each get a row.
    """
    df = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kinds = BASE_KINDS + MORE_KINDS
    nothing = F.array().cast("array<string>")
    found = [F.when(F.contains("text", F.lit(k.needs)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(nothing).alias(f"found_{k.name}") for k in kinds]
    df = df.select("doc_id", "text", *found)
    gaps = [F.when(F.size(f"found_{k.name}") > 0, F.split("text", k.pattern, -1)).alias(f"gaps_{k.name}") for k in kinds]
    df = df.select("doc_id", *(f"found_{k.name}" for k in kinds), *gaps)
    ends = [F.when(F.size(f"found_{k.name}") > 0, _ends(F.zip_with(f"found_{k.name}", F.slice(f"gaps_{k.name}", 1, F.size(f"found_{k.name}")), lambda f, g: (F.length(f) + F.length(g)).cast("long")))).alias(f"ends_{k.name}") for k in kinds]
    df = df.select("*", *ends)
    spans = [_entities(kind, number) for number, kind in enumerate(kinds)]
    return df.select("doc_id", F.array_sort(F.concat(*spans)).alias("entities"))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document of the corpus: counts by kind, spans, and a digest of the base spans."""
    found = find_personal_data(documents(spark, folder))
    listed = lambda spans: F.array_join(F.transform(spans, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")
    base = F.filter("entities", lambda e: e["kind_no"] < len(BASE_KINDS))
    count = lambda name: F.size(F.filter("entities", lambda e: e["kind"] == name)).cast("long")
    return found.select("doc_id", *(count(k.name).alias(f"n_{k.name}") for k in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("entities")).alias("spans"))
