"""Personal data in texts: patterns propose, checksums confirm, context weighs in.

Everything is native Spark: a pattern's matches are fenced with a control
character, the text is split at the fences, and running lengths of the parts
give each match its place.  Patterns are written so that no text makes them
backtrack over long runs or recurse: separators inside a number or a host name
are first turned into one control character, after which a run is one
character class.

Kinds and what confirms them:

==========  ==========================================================
email       host name of two labels or more
ip          four parts of at most 255
card        14 to 19 digits with a valid Luhn sum
phone       international form, 10 to 15 digits
iban        its country's length and a valid mod-97 sum
local_phone national form, accepted only where a nearby word speaks of phones
==========  ==========================================================

Scores: a confirmed match starts at its kind's score, and a fitting word in the
40 characters before it adds ``CONTEXT_BONUS``.  Matches below
``ACCEPT_SCORE`` are dropped; only ``local_phone`` starts below it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.staging import compute_once
from feedlens.sources.tables import table_path

FENCE, JOINT, BLANKED = "\x01", "\x02", "\x03"
BLOCK = 256
CONTEXT_CHARS, CONTEXT_BONUS, ACCEPT_SCORE = 40, 0.4, 0.5

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())


class Kind(NamedTuple):
    """How one kind is found.

    hint: characters without which no match is possible.
    needs: where there are none, an expression that every confirmed match holds.
    joints: single separators to turn into one control character first.
    """

    name: str
    hint: str
    joints: str | None
    pattern: str
    score: float
    context: str
    needs: str = ""


BASE_KINDS = (
    Kind("email", "@", r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])",
         r"(?:\G|(?<![A-Za-z0-9._%+\x02-]))[A-Za-z0-9._%+\x02-]++@[A-Za-z0-9-]++\x02[A-Za-z0-9\x02-]++",
         0.9, "mail|contact|write"),
    Kind("ip", ".", None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address"),
    Kind("card", "", r"(?<=[0-9])[ -](?=[0-9])", r"[0-9][0-9\x02]++", 0.8, "card|visa|pay|credit",
         r"(?:[0-9][ -]?){13}[0-9]"),
    Kind("phone", "+", None, r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
)
ADDED_KINDS = (
    Kind("iban", "", None, rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", 0.9, "iban|bank|account",
         "[A-Z]{2}[0-9]{2}"),
    Kind("local_phone", "", None, r"(?<![0-9+.(-])(?<![0-9)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.2,
         "phone|tel|call|mobile|fax", "[0-9]{3}"),
)
KINDS = BASE_KINDS + ADDED_KINDS


def _parts(text: Column, kind: Kind) -> Column:
    """The text split around the kind's matches: every second part is a match."""
    joined = F.regexp_replace(text, kind.joints, JOINT) if kind.joints else text
    fenced = F.regexp_replace(joined, f"({kind.pattern})", f"{FENCE}$1{FENCE}")
    possible = text.contains(kind.hint) if kind.hint else text.rlike(kind.needs)
    return F.when(possible, F.split(fenced, FENCE, -1))


def _running(sizes: Column) -> Column:
    """Sum of the elements before each one.  Its time is quadratic; use it on short arrays."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("before"))
    return F.aggregate(sizes, start, lambda s, x: F.struct(
        (s["at"] + x).alias("at"), F.concat(s["before"], F.array(s["at"])).alias("before")), lambda s: s["before"])


def _starts(parts: Column) -> Column:
    """Where each part begins, in blocks so that texts with very many matches stay cheap."""
    sizes = F.transform(parts, lambda p: F.length(p).cast("long"))
    blocks = F.transform(F.sequence(F.lit(0), ((F.size(parts) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(parts, b * BLOCK + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, p: s + F.length(p)))
    within = F.transform(blocks, lambda b: _running(F.transform(b, lambda p: F.length(p).cast("long"))))
    many = F.flatten(F.zip_with(within, _running(totals), lambda w, base: F.transform(w, lambda x: x + base)))
    return F.when(F.size(parts) <= BLOCK, _running(sizes)).otherwise(many)


def _mod97(iban: Column) -> Column:
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _confirmed(kind: str, found: Column) -> Column:
    """Whether a proposed match passes its kind's checks; ``found`` has text and digits."""
    digits = F.length(found["digits"])
    if kind == "ip":
        return found["text"].rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.when(digits.between(14, 19), F.call_function("luhn_check", found["digits"])).otherwise(False)
    if kind == "phone":
        return digits.between(10, 15)
    if kind == "iban":
        return _mod97(F.replace(found["text"], F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _before(parts: Column, i: Column) -> Column:
    """The last characters before part ``i``, through earlier matches where the gap is short.

    A match has two characters or more, so no more parts than characters, and one, can reach into them.
    """
    tail = lambda p: F.right(p, F.lit(CONTEXT_CHARS))
    reach = F.least(i, F.lit(CONTEXT_CHARS + 1))
    near = F.array_join(F.transform(F.slice(parts, i - reach + 1, reach), tail), "")
    return F.when(F.length(parts[i - 1]) >= CONTEXT_CHARS, tail(parts[i - 1])).otherwise(tail(near))


def _found(place: int, kind: Kind) -> Column:
    """Confirmed matches of one kind with their places and scores."""
    parts, starts = F.col(f"_parts_{kind.name}"), F.col(f"_starts_{kind.name}")
    odd = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2))).otherwise(F.array().cast("array<int>"))
    proposed = F.transform(odd, lambda i: F.struct(
        starts[i].alias("start"), F.lit(place).alias("place"), (starts[i] + F.length(parts[i])).alias("end"),
        parts[i].alias("text"), F.regexp_replace(parts[i], "[^0-9]", "").alias("digits"),
        (F.lit(kind.score) + F.when(F.lower(_before(parts, i)).rlike(kind.context),
                                    CONTEXT_BONUS).otherwise(0.0)).alias("score")))
    kept = F.filter(proposed, lambda m: _confirmed(kind.name, m) & (m["score"] >= ACCEPT_SCORE))
    return F.coalesce(F.transform(kept, lambda m: F.struct(
        m["start"].alias("start"), m["place"].alias("place"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
        m["score"].alias("score"))), F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: matches in order of start, then kind.

    Places count code points, the end is exclusive.  A null or empty text has
    none.  Matches of one kind don't overlap; those of two kinds may.  Rows
    are handled one by one, so repeated rows give repeated results, and other
    columns of ``docs`` are not looked at.
    """
    text = F.coalesce("text", F.lit(""))
    text = F.when(text.contains(FENCE) | text.contains(JOINT), F.translate(text, FENCE + JOINT, BLANKED * 2)).otherwise(text)
    split = compute_once(docs.select("doc_id", text.alias("_text")),
                         **{f"_parts_{k.name}": _parts(F.col("_text"), k) for k in KINDS}).drop("_text")
    placed = compute_once(split, **{f"_starts_{k.name}": F.when(F.size(f"_parts_{k.name}") > 1, _starts(F.col(f"_parts_{k.name}")))
                                    for k in KINDS})
    return compute_once(placed.select("*"), found=F.array_sort(F.concat(*[_found(i, k) for i, k in enumerate(KINDS)]))
                        ).select("doc_id", "found")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind per document, all spans, and a digest of those found by form and checksum alone."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    base = F.filter("found", lambda m: m["place"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(k.name).alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
