"""Personal data in texts: e-mail and IP addresses, payment cards, phone, bank account and social security numbers.

Patterns propose spans, checksums and number ranges confirm them, and words nearby
raise a span's score.  Everything is built from Spark's own functions and stays in
the JVM; rows are never shuffled.  Each pattern runs over the whole text, and where it
matches once more for the gaps between the matches, whose lengths give the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
NEARBY = 40  # characters before and after a span whose words count

#: Lengths of bank account numbers (IBAN) and the countries that use them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI NL", 19: "SI", 20: "AT EE KZ LT LU", 21: "CH HR LI LV", 22: "BG DE GB IE RS", 23: "AE IL",
    24: "CZ ES MD RO SA SE SK TN", 25: "PT", 26: "IS TR", 27: "FR GR IT MC", 28: "AZ CY HU PL", 29: "BR UA",
}


@dataclass(frozen=True)
class Kind:
    """A kind of span: what proposes it, what confirms it, its score, and the words nearby that add to it.

    Patterns start at the start of a run of letters or digits, so that long runs are
    read once; they look back only after a first match, as most places have none.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    holds: str = ""


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _account_number(found: Column) -> Column:
    """Whether an IBAN leaves 1 when divided by 97: its first four characters go last, letters count from 10."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


_ACCOUNTS = "|".join(f"(?<=(?:{names.replace(' ', '|')})..)(?:\\x20?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNT_LENGTHS.items())

#: In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda x: F.lit(True), 0.8, "mail|contact|write|kontakt|schreib|correo|courriel|escrib", "@",
    ),
    Kind(
        "ip", r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda x: x.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"),
        0.6, r"\bip\b|address|server|host|login|adresse|direcci", ".",
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?+[0-9]){11,}+",
        lambda x: F.length(_digits(x)).between(12, 19) & F.call_function("luhn_check", _digits(x)),
        0.7, "card|visa|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda x: F.length(_digits(x)).between(9, 15), 0.6, r"phone|\btel|call|mobile|fax|anruf|appel|llama", "+",
    ),
    Kind("iban", rf"[A-Z]{{2}}[0-9]{{2}}(?<![A-Za-z0-9].{{4}})(?:{_ACCOUNTS})(?![A-Za-z0-9])", _account_number, 0.8, "iban|account|bank|konto|compte|cuenta"),
    # No checksum, so only words nearby lift it above the least score.
    Kind("ssn", r"[0-9]{3}-(?<![0-9-].{4})(?<!(?:000|666|9..)-)(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda x: F.lit(True), 0.3, r"\bssn\b|social security", "-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def running_sums(values: Column) -> Column:
    """Sums of an array's first one, two, ... items, in as many steps as its length has binary digits."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans``, by start and then in the order of ``KINDS``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``value``
    and ``score``.  Spans of one kind never overlap, those of different kinds may.
    Null and empty texts have no spans; repeated rows each have their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = {k.name: (f"hits_{k.name}", f"gaps_{k.name}") for k in KINDS}
    # Texts without a kind's telling character are not searched for it.
    hits = [F.when(F.col("text").contains(k.holds), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(found[k.name][0]) for k in KINDS]
    rows = rows.select("id", "text", *hits)
    gaps = [F.when(F.size(found[k.name][0]) > 0, F.split("text", k.pattern, -1)).alias(found[k.name][1]) for k in KINDS]
    rows = rows.select("id", *[hits for hits, _ in found.values()], *gaps)
    ends = [running_sums(F.zip_with(hits, gaps, lambda hit, gap: F.coalesce(F.length(hit), F.lit(0)) + F.length(gap))).alias(f"ends_{name}") for name, (hits, gaps) in found.items()]
    rows = rows.select("*", *ends)

    def spans(place: int, kind: Kind) -> Column:
        hits, gaps = found[kind.name]
        after = F.slice(gaps, F.lit(2), F.size(gaps))

        def span(x: Column) -> Column:
            nearby = F.lower(F.concat_ws(" ", F.substring(x["before"], -NEARBY, NEARBY), F.substring(x["after"], 1, NEARBY)))
            score = F.lit(kind.score) + F.when(nearby.rlike(kind.context), 0.2).otherwise(0.0)
            return F.struct(
                (x["end"] - F.length(x["hit"])).alias("start"), F.lit(place).alias("place"), x["end"].alias("end"),
                F.lit(kind.name).alias("kind"), x["hit"].alias("value"), score.alias("score"),
            )

        joined = F.arrays_zip(F.col(hits).alias("hit"), F.col(gaps).alias("before"), after.alias("after"), F.col(f"ends_{kind.name}").alias("end"))
        kept = F.filter(joined, lambda x: x["hit"].isNotNull() & kind.confirmed(x["hit"]))
        return F.filter(F.transform(kept, span), lambda s: s["score"] >= least_score)

    every = F.array_sort(F.flatten(F.array(*[F.coalesce(spans(i, k), F.array()) for i, k in enumerate(KINDS)])))
    named = F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"], s["score"]))
    return rows.select(F.col("id").alias(id_column), named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the number of spans of each basic kind, a digest of these spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
