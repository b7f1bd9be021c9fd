"""Personal data in text: patterns for direct identifiers, and terms that give them away.

Direct identifiers are matched by pattern.  Other words can disclose them too: a name that
nearly always stands beside the same address says whose it is.  Co-occurrence over the
corpus measures this: a term is disclosing when, in enough different contexts, it stands near
one identifier in most of the different texts that hold it.  All steps are SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive loops and lookbehinds keep long runs linear; what they match is the leftmost, longest match.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = "term"
# A text without the marker holds no match of the kind.
_MARKERS = {"email": "@", "phone": "+"}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_IP = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
# Characters of context on each side of an identifier in which terms count as near.
CONTEXT_CHARS = 60
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
_BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """Whether every second digit from the right, doubled and reduced by 9 if over 9, and the others add up to a multiple of 10."""
    digits = F.transform(F.split(F.reverse(_digits(match)), "(?!^)(?!$)"), lambda d: d.cast("int"))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(_IP)
    if kind == "card":
        return _passes_luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def _block_totals(steps: str) -> Column:
    blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int"))
    return F.transform(blocks, lambda b: _total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))


def _running_totals(steps: str, blocks: str) -> Column:
    """The sum of the steps up to each, from whole blocks and the rest of the last one."""

    def total(_: Column, i: Column) -> Column:
        whole = F.floor(i / _BLOCK).cast("int")
        return _total(F.slice(blocks, 1, whole)) + _total(F.slice(steps, whole * _BLOCK + 1, i % _BLOCK + 1))

    return F.transform(steps, total)


def _with_matches(docs: DataFrame, text: str, patterns: dict[str, Column]) -> DataFrame:
    """``docs`` with one column per kind: ``array<struct<start, end, match>>`` in code points, end exclusive.

    The lengths of the text between matches give their places.  They are summed in blocks, so thousands of
    matches in a text stay cheap.
    """
    found, steps, blocks, ends, spans = ({} for _ in range(5))
    for kind, pattern in patterns.items():
        names = [f"_{kind}_{part}" for part in ("found", "steps", "blocks", "ends")]
        marked = F.contains(text, F.lit(_MARKERS[kind])) if kind in _MARKERS else pattern.isNotNull()
        found[names[0]] = F.when(marked, F.regexp_extract_all(text, pattern, F.lit(0)))
        between = F.slice(F.split(text, pattern, -1), 1, F.size(names[0]))
        steps[names[1]] = F.when(F.size(names[0]) > 0, F.zip_with(between, names[0], lambda a, b: F.length(a) + F.length(b)))
        blocks[names[2]] = _block_totals(names[1])
        ends[names[3]] = _running_totals(names[1], names[2])
        placed = F.zip_with(
            names[0], names[3], lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))
        )
        spans[kind] = F.coalesce(placed, F.array().cast("array<struct<start:int,end:int,match:string>>"))
    for stage in (found, steps, blocks, ends, spans):
        docs = docs.withColumns(stage)
    return docs.drop(*found, *steps, *blocks, *ends)


def _tagged(kind: str, rank: int) -> Column:
    return F.transform(
        kind,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match")
        ),
    )


def _in_order(kinds: Sequence[str]) -> Column:
    """The spans of all kinds as ``array<struct<start, rank, end, kind, match>>``, by start, then kind as listed."""
    return F.array_sort(F.concat(*(_tagged(kind, rank) for rank, kind in enumerate(kinds))))


def _valid_only(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["match"]))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, email, ip, card, phone)`` of every row; the last four list the valid matches of each kind.

    A null text is an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = _with_matches(texts, "text", {kind: F.lit(p) for kind, p in PATTERNS.items()})
    return found.withColumns({kind: _valid_only(kind) for kind in KINDS})


def _terms(text: Column) -> Column:
    """Distinct lower-case words of three or more letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"), F.lit(0)))


def disclosing_terms(found: DataFrame, folder: str, min_contexts: int = MIN_CONTEXTS, min_share: float = MIN_SHARE) -> DataFrame:
    """``(md5, terms)`` for the texts that hold terms which disclose an identifier, by the digest of the text.

    ``found`` is the result of ``find_identifiers``.  Copies of a context or a text count once.  A term discloses an
    identifier when it stands near it in at least ``min_contexts`` contexts, and in at least ``min_share`` of all texts
    that hold the term.  Intermediate tables are written under ``folder`` so that Spark knows their size.
    """
    read = found.sparkSession.read
    texts = found.withColumn("md5", F.md5("text"))
    spans = texts.select("text", "md5", F.explode(_in_order(KINDS)).alias("s"))
    before = F.substring("text", F.greatest(F.col("s.start") - CONTEXT_CHARS, F.lit(0)) + 1, F.least("s.start", F.lit(CONTEXT_CHARS)))
    after = F.substring("text", F.col("s.end") + 1, F.lit(CONTEXT_CHARS))
    # The outermost words may be cut by the context's border.
    context = F.concat(F.regexp_replace(before, r"^[\p{L}\p{N}]+", ""), F.lit(" "), F.regexp_replace(after, r"[\p{L}\p{N}]+$", ""))
    near = spans.select(
        F.xxhash64("s.kind", "s.match").alias("identifier"), F.xxhash64(before, after).alias("place"), "md5", context.alias("context")
    )
    near = near.select("identifier", "place", "md5", F.explode(_terms(F.col("context"))).alias("term")).distinct()
    near.write.mode("overwrite").parquet(f"{folder}/near")
    near = read.parquet(f"{folder}/near")
    pairs = near.groupBy("identifier", "term").agg(F.countDistinct("place").alias("contexts"), F.countDistinct("md5").alias("texts"))
    terms = pairs.filter(F.col("contexts") >= min_contexts).groupBy("term").agg(F.max("texts").alias("near_one"))
    # All texts with the term are at least those with it near any identifier, so this only drops terms that fail below.
    near_any = near.groupBy("term").agg(F.countDistinct("md5").alias("near_any"))
    terms = terms.join(near_any, "term").filter(F.col("near_one") >= min_share * F.col("near_any"))
    terms.select("term", "near_one").write.mode("overwrite").parquet(f"{folder}/candidates")
    held = texts.select("md5", F.explode(_terms(F.col("text"))).alias("term")).join(read.parquet(f"{folder}/candidates"), "term")
    held.write.mode("overwrite").parquet(f"{folder}/held")
    held = read.parquet(f"{folder}/held")
    sure = held.groupBy("term").agg(F.countDistinct("md5").alias("texts"), F.max("near_one").alias("near_one"))
    sure = sure.filter(F.col("near_one") >= min_share * F.col("texts")).select("term")
    held.join(sure, "term").groupBy("md5").agg(F.sort_array(F.collect_set("term")).alias("terms")).write.mode("overwrite").parquet(f"{folder}/terms")
    return read.parquet(f"{folder}/terms")


def find_personal_data(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, email, ip, card, phone, term)``: identifiers and disclosing terms of every row.

    ``folder`` is a new folder on shared storage for intermediate tables.
    """
    found = find_identifiers(docs, id_col, text_col)
    terms = disclosing_terms(found, folder)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    joined = found.withColumn("md5", F.md5("text")).join(terms, "md5", "left").withColumn("pattern", pattern)
    return _with_matches(joined, "text", {TERM: F.col("pattern")}).drop("md5", "terms", "pattern")


def listed_spans(kinds: Sequence[str]) -> Column:
    """The spans of the kinds as text: ``kind:start:end``, comma-joined in order."""
    return F.array_join(F.transform(_in_order(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _generalised(spans: Column, text: str) -> Column:
    """``text`` with each span replaced by its kind in brackets; spans that overlap an earlier one join it."""
    pieces = F.transform(
        spans,
        lambda s, i: F.struct(
            F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda e: e["end"])), F.lit(0)).alias("from"),
            s["start"].alias("start"),
            s["kind"].alias("kind"),
        ),
    )
    replaced = F.transform(
        pieces,
        lambda p: F.when(p["start"] < p["from"], F.lit("")).otherwise(
            F.concat(F.substring(text, p["from"] + 1, p["start"] - p["from"]), F.lit("["), F.upper(p["kind"]), F.lit("]"))
        ),
    )
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.concat(F.array_join(replaced, ""), F.substring(text, end + 1, F.length(text)))


def sanitise(docs: DataFrame, folder: str, text_col: str = "text") -> DataFrame:
    """``docs`` with identifiers and disclosing terms generalised to their kind, such as ``[EMAIL]``.

    Other columns, null texts and texts without a finding stay as they are.
    """
    others = {name: f"c{i}" for i, name in enumerate(docs.columns) if name != text_col}
    row = F.struct(docs[text_col].isNull().alias("empty"), *(docs[name].alias(place) for name, place in others.items()))
    found = find_personal_data(docs.select(row.alias("row"), docs[text_col].alias("text")), folder, "row", "text")
    found = found.withColumn("spans", _in_order((*KINDS, TERM)))
    text = F.when(F.size("spans") > 0, _generalised(F.col("spans"), "text")).when(~F.col("id.empty"), F.col("text"))
    return found.select(*(F.col(f"id.{others[name]}").alias(name) if name in others else text.alias(name) for name in docs.columns))
