"""Scanning texts for secrets: known forms by pattern, unknown ones by character statistics.

Three known forms are matched by pattern: a value assigned to a name such as ``token`` or
``password``, access key ids, and long runs of hexadecimal digits. Other long tokens are
judged by two Markov models of characters, one of random strings and one of ordinary words and
identifiers. Each gives a token a likelihood; where the ratio speaks for the random model, the
token is reported as ``random``.

Everything runs as column expressions. Positions come from cutting a text into the stretches
before each match and the matches: their lengths add up to code point offsets.

Defined results: a null text has no secrets and every row gets a result; repeated rows are
scanned each on their own. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.staging import staged

_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = r"[A-Za-z0-9+/_.=-]"


@dataclass(frozen=True)
class Form:
    """A kind of secret: its pattern with the judged part as group, that part's least length.

    ``hint`` matches in every text that holds such a secret and spares the others the cutting.
    """

    kind: str
    pattern: str
    least: int
    hint: str


#: Order of kinds where spans start at one place.
FORMS = (
    Form("assign", rf"{_NAME}({_VALUE}+)", 12, rf"[:=]\x20*[\"']?{_VALUE}{{12}}"),
    Form("access", r"(AKIA[A-Z0-9]+)", 18, r"AKIA[A-Z0-9]{14}"),
    Form("hex", r"([0-9a-f]+)", 16, r"[0-9a-f]{16}"),
)
#: Tokens long enough for the models to judge.
TOKEN = Form("random", r"([A-Za-z0-9+/_=-]{20,})", 20, r"[A-Za-z0-9+/_=-]{20}")
#: Kinds by place, from 1.
KINDS = tuple(form.kind for form in (*FORMS, TOKEN))
#: Characters that values are made of, for smoothing.
SYMBOLS = 67.0
_SPAN = "array<struct<start:int,place:int,end:int,value:string>>"


def find_spans(text: Column, form: Form, place: int) -> Column:
    """The leftmost non-overlapping matches of ``form`` whose judged part is long enough."""
    cut = rf"(?s)\G(.*?)({form.pattern})"  # each cut begins where the last one ended
    before, match, value = (F.regexp_extract_all(text, F.lit(cut), F.lit(i)) for i in (1, 2, 3))
    parts = F.arrays_zip(before.alias("before"), match.alias("match"), value.alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), part["value"].alias("value")
        )
        spans = F.when(F.length(part["value"]) >= form.least, F.concat(found["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(found["spans"]).alias("spans"))

    none = F.expr(f"cast(array() as {_SPAN})")
    folded = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(form.hint), folded).otherwise(none)


def character_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled ``(value, is_random)`` samples.

    Entry ``128 * a + b`` is the logarithm of how much likelier character ``b`` follows ``a``
    in a random string than in an ordinary one. One is added to every count, so rare pairs
    stay near neutral. The table has a fixed size whatever the samples; without any random
    sample every entry is 0.
    """
    letters = F.split("value", "")
    pairs = F.zip_with(letters, F.slice(letters, F.lit(2), F.length("value")), lambda a, b: F.concat(a, b))
    counts = (
        strings.where(F.length("value") > 1)
        .select("is_random", F.explode(pairs).alias("pair"))
        .groupBy(F.ascii("pair").alias("first"), F.ascii(F.substring("pair", 2, 1)).alias("second"))
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .where("first BETWEEN 1 AND 127 AND second BETWEEN 1 AND 127")
        .collect()
    )
    after_random, after_ordinary = [SYMBOLS] * 128, [SYMBOLS] * 128
    for row in counts:
        after_random[row["first"]] += row["random"]
        after_ordinary[row["first"]] += row["ordinary"]
    ratios = [0.0] * (128 * 128)
    if any(row["random"] for row in counts):
        for row in counts:
            random = (row["random"] + 1) / after_random[row["first"]]
            ordinary = (row["ordinary"] + 1) / after_ordinary[row["first"]]
            ratios[128 * row["first"] + row["second"]] = round(math.log(random / ordinary), 4)
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair; positive speaks for a random string."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.split(token, ""), F.ascii)
    after = F.slice(codes, F.lit(2), F.length(token))
    steps = F.zip_with(codes, after, lambda a, b: F.coalesce(F.get(table, a * 128 + b), F.lit(0.0)))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step) / (F.length(token) - 1)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 5000,
    least_ratio: float = 0.5,
) -> DataFrame:
    """One row per document: ``id, spans``, an array of ``(start, place, end, value)``.

    ``place`` is the position of the span's kind in :data:`KINDS`; spans are ordered by start,
    then kind. Random strings are learned from the values of the known forms in all documents,
    ordinary ones from the tokens of about ``sample_docs`` documents without a known form.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[find_spans(text, form, place) for place, form in enumerate(FORMS, 1)])
    found = docs.select(
        F.col(id_col).alias("id"), known.alias("known"), find_spans(text, TOKEN, len(KINDS)).alias("tokens")
    )
    found = staged(found, "secret-spans")

    share = min(1.0, sample_docs / max(1, found.count()))
    ordinary = docs.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 20)) < share * (1 << 20))
    for form in FORMS:
        ordinary = ordinary.where(~F.col(text_col).rlike(form.hint))
    ordinary = ordinary.select(
        F.explode(F.regexp_extract_all(text_col, F.lit(r"[A-Za-z0-9_-]{6,}"), F.lit(0))).alias("value"),
        F.lit(False).alias("is_random"),
    )
    random = found.select(F.explode("known.value").alias("value"), F.lit(True).alias("is_random"))
    ratios = character_ratios(ordinary.unionByName(random))

    def unknown(token: Column) -> Column:
        overlaps = F.exists("known", lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
        return ~overlaps & (randomness(token["value"], ratios) > least_ratio)

    spans = F.array_sort(F.concat("known", F.filter("tokens", unknown)))
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Counts per known kind, a digest of the known spans, and all spans as text."""
    found = find_secrets(docs, id_col, text_col, **settings)

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["place"]), s["start"], s["end"])), ","
        )

    def of(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["place"] == place)).cast("long")

    known = F.filter("spans", lambda s: s["place"] <= len(FORMS))
    return found.select(
        id_col,
        *[of(place).alias(f"n_{form.kind}") for place, form in enumerate(FORMS, 1)],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
