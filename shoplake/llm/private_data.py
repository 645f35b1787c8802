"""Personal data: protected values, and the terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
checksum.  Other words can reveal them too: a name that keeps standing beside one address
identifies its owner wherever it occurs.  Corpus co-occurrence measures this: a term is
*revealing* when it stands near the same protected value in several different
contexts, and seeing the term makes that value likely.  ``sanitise`` replaces protected values
by their kind and removes revealing terms.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import read_table, stored

KINDS = ["email", "ip", "card", "phone", "term"]
# \G or a look-behind lets a match start only where it can be the leftmost one, which keeps
# long runs of letters or digits linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Words on either side of a protected value that may reveal it.
NEARBY_WORDS = 5
#: A term reveals a value from so many different contexts, if at least such a share of the term's
#: different surroundings lies beside that value.
FEWEST_CONTEXTS = 3
DISCLOSURE = 0.5
SHORTEST_TERM = 3
SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All leftmost matches of a pattern as spans: start and end in code points, kind, value.

    The pieces between the matches give the places.
    """
    found = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)),
                       F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"))
        return F.when(match["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), add, lambda s: s["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit of a number of up to 19 digits is its Luhn check digit."""
    worth = F.transform(F.split(F.reverse(number), ""), lambda digit, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), digit.cast("int") + 1))
        .otherwise(digit.cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, x: total + x) % 10 == 0


def protected_values(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers, by start and then kind."""
    def found(kind: str, pattern: str, hint: str, valid=None) -> Column:
        spans = matches(text, F.lit(pattern), kind)
        return F.when(text.rlike(hint), F.filter(spans, valid) if valid else spans).otherwise(no_spans())

    spans = F.concat(
        found("email", EMAIL, "@"),
        found("ip", IP, r"[0-9]\.[0-9]", lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        found("card", CARD, "[0-9]{2}|[0-9][ -][0-9]", lambda s: passes_luhn(digits(s["value"]))),
        found("phone", PHONE, r"\+[0-9]", lambda s: F.length(digits(s["value"])).between(9, 15)))
    return in_order(spans)


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of ``KINDS``."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
                                                  s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def words(text: Column) -> Column:
    """Runs of letters and digits that are long enough to identify somebody."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: F.length(word) >= SHORTEST_TERM)


def surroundings(found: str) -> Column:
    """Every word of an array column with its place and a hash of itself and its neighbours: at, term, window."""
    def around(word: Column, at: Column) -> Column:
        near = F.slice(found, F.greatest(at - NEARBY_WORDS, F.lit(0)) + 1, F.least(at, F.lit(NEARBY_WORDS)) + NEARBY_WORDS + 1)
        return F.struct(at.alias("at"), word.alias("term"), F.xxhash64(near).alias("window"))
    return F.transform(found, around)


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that disclose a protected value: term, and disclosure (the likelihood of the value given the term).

    ``found`` has text and spans.  Repeated contexts count once, beside a value and elsewhere, so
    copies of a document prove nothing and hide nothing.
    """
    spot = found.where(F.size("spans") > 0).select("text", F.explode("spans").alias("span"))
    before = words(F.substring("text", F.greatest(F.col("span.start") - 400, F.lit(0)) + 1,
                               F.least(F.col("span.start"), F.lit(400))))
    after = words(F.substring("text", F.col("span.end") + 1, F.lit(400)))
    own = words(F.col("span.value"))
    beside = F.col("at").between(F.col("first") - NEARBY_WORDS, F.col("first") - 1) | F.col("at").between(
        F.col("next"), F.col("next") + NEARBY_WORDS - 1)
    near = (spot.select(F.col("span.value").alias("value"), before.alias("before"), own.alias("own"), after.alias("after"))
            .select("value", F.size("before").alias("first"), (F.size("before") + F.size("own")).alias("next"),
                    F.xxhash64(F.slice(F.reverse("before"), 1, NEARBY_WORDS), F.slice("after", 1, NEARBY_WORDS)).alias("context"),
                    F.concat("before", "own", "after").alias("words"))
            .select("value", "first", "next", "context", F.inline(surroundings("words")))
            .where(beside & ~F.col("value").contains(F.col("term")) & ~F.col("term").rlike("[@0-9]")))
    together = (near.groupBy("term", "value")
                .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("window").alias("windows"))
                .where(F.col("contexts") >= FEWEST_CONTEXTS)
                .groupBy("term").agg(F.max("windows").alias("windows")))
    candidates = stored(together, "candidate-terms")
    if candidates.isEmpty():         # nothing to count
        return candidates.select("term", F.col("windows").cast("double").alias("disclosure"))
    everywhere = (found.select(words(F.col("text")).alias("words")).select(F.inline(surroundings("words")))
                  .join(candidates.select("term"), "term").select("term", "window").distinct()
                  .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    disclosure = F.col("windows") / F.col("n")
    return stored(candidates.join(everywhere, "term").select("term", disclosure.alias("disclosure"))
                  .where(F.col("disclosure") >= DISCLOSURE), "revealing-terms")


def find_private(docs: DataFrame, column: str = "spans") -> DataFrame:
    """The rows of ``docs`` with a new ``column``: spans of protected values and revealing terms by start.

    Null and empty texts have no spans.  Repeated rows and null ids are searched like others; an empty table gives none.
    """
    found = docs.withColumn(column, F.coalesce(protected_values(F.col("text")), no_spans()))
    terms = revealing_terms(found.select("text", F.col(column).alias("spans")))
    if terms.isEmpty():
        return found
    hits = (docs.select("doc_id", F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
            .join(terms, "term").groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("term").alias("hit_terms")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:\Q"), F.array_join(hits["hit_terms"], r"\E|\Q"),
                       F.lit(r"\E)(?![\p{L}\p{N}])"))
    both = in_order(F.concat(found[column], matches(found["text"], pattern, "term")))
    spans = F.when(hits["hit_terms"].isNull(), found[column]).otherwise(both)
    return (found.join(hits, found["doc_id"].eqNullSafe(hits["hit_id"]), "left")
            .select(*(found[c] for c in docs.columns if c != column), spans.alias(column)))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values replaced by their kind (``[email]``) and revealing terms by ``[removed]``.

    Overlapping spans become one replacement, named after the first.  Other columns stay
    as they are, but n_chars, where there is one, follows the new text.  Null texts stay null; repeated rows and
    rows without an id are treated like others; an empty table stays empty.
    """
    def replace(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "[removed]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(
            F.concat(state["parts"], F.array(kept, label)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    spans = "spans"
    while spans in map(str.lower, docs.columns):
        spans += "_"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, start, replace, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    out = find_private(docs, spans).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind, a digest of the protected values, all spans."""
    found = find_private(read_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    protected = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts[:4], F.sha2(written(protected), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), counts[4])
