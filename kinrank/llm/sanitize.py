"""Personal data in whole texts: fixed patterns, and words that give away what the patterns hide.

A word reveals a protected value (an e-mail address, a phone number) as far as
seeing the word tells that the value is in the text. Over the whole collection that is
the pointwise mutual information of word and value, as a share of the value's
own information content: 1 if the word never occurs without the value, about 0
for an ordinary word. Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import column, free_name, once, row_hash
from kinrank.session import checkpoint_dir

#: Patterns by kind. Repeats never give back what they took, and a match starts only where a run of its characters
#: starts or the last match ended, so that long runs without a match are passed once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_WORD = r"\p{L}{2,}"
_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _located(text: Column, found: Column, pattern: Column, kind: str, kind_no: int) -> Column:
    """Spans, in code points, of the matches ``found`` of ``pattern``: each follows the text between it and the last."""
    none = F.array().cast(_SPANS)

    def spans(parts: Column) -> Column:
        def place(done: Column, at: Column) -> Column:
            value = F.get(parts["found"], at)
            start = done["end"] + F.length(F.get(parts["between"], at))
            end = start + F.length(value)
            span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                            F.lit(kind).alias("kind"), value.alias("value"))
            return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(parts["found"]) - 1),
                           F.struct(F.lit(0).alias("end"), none.alias("spans")), place, lambda done: done["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("between"), found.alias("found"))
    return F.when(F.size(found) > 0, once(parts, spans)).otherwise(none)


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: VALID[kind](s["value"]))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def with_patterns(docs: DataFrame, text: Column, into: str) -> DataFrame:
    """``docs`` and a column ``into`` with the valid matches of every kind, by start and then kind."""
    names = {kind: free_name(docs, f"{into}_{kind}") for kind in PATTERNS}
    nothing = F.array().cast("array<string>")

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(F.contains(text, F.lit(MARKS[kind])), found).otherwise(nothing) if kind in MARKS else found

    found = docs.select("*", *(F.coalesce(matches(kind), nothing).alias(name) for kind, name in names.items()))
    spans = [_valid(_located(text, column(name), F.lit(PATTERNS[kind]), kind, n), kind)
             for n, (kind, name) in enumerate(names.items())]
    return found.select(*(column(c) for c in docs.columns), F.array_sort(F.concat(*spans)).alias(into))


def _near(text: Column, span: Column, words: int, reach: int = 200) -> Column:
    """The last ``words`` words before and the first after a span, looked for within ``reach`` characters."""
    before = F.substring(text, F.greatest(span["start"] - reach, F.lit(0)) + 1, F.least(span["start"], F.lit(reach)))
    after = F.substring(text, span["end"] + 1, F.lit(reach))
    left, right = (F.regexp_extract_all(F.lower(x), F.lit(_WORD), F.lit(0)) for x in (before, after))
    return F.concat(F.slice(F.reverse(left), 1, words), F.slice(right, 1, words))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a line end in place of each span."""
    def step(done: Column, span: Column) -> Column:
        part = F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.concat(done["parts"], F.array(part)).alias("parts"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts")), step, lambda done: F.array_join(
        F.concat(done["parts"], F.array(F.substring(text, done["end"] + 1, F.length(text)))), "\n"))


def _surrounded(text: Column, words: int) -> Column:
    """The different ``(word, near, first)`` of a text: ``near`` stands for up to ``words`` words on each side, ``first`` is 1 once per word."""
    def pairs(found: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(found, lambda w, i: F.struct(w.alias("word"), F.xxhash64(
            F.slice(found, F.greatest(i - words, F.lit(0)) + 1, F.least(i, F.lit(words)) + words + 1)).alias("near")))))

    def marked(sorted_pairs: Column) -> Column:
        return F.transform(sorted_pairs, lambda p, i: F.struct(p["word"].alias("word"), p["near"].alias("near"), F.when(
            (i > 0) & (F.get(sorted_pairs, i - 1)["word"] == p["word"]), 0).otherwise(1).alias("first")))

    return once(once(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), pairs), marked)


def revealing_words(docs: DataFrame, text_col: str, row_key: Column, words: int, threshold: float, contexts: int) -> DataFrame:
    """``(row_key, general, remove)``: for rows with protected values, patterns of the words that reveal one of them.

    A word counts if it stands near a value, or anywhere in the texts of a value
    that at least ``contexts`` different texts have. It must do so in at least
    ``contexts`` different surroundings of ``words`` words on each side, so that
    copies of one passage are no evidence, and its share of the value's
    information must reach ``threshold``. Words with the whole
    information are to be removed, the others to be generalised.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(row_key.alias("row_key"), column(text_col).cast("string").alias("text"))
    protected = with_patterns(texts, F.col("text"), "spans").where(F.size("spans") > 0)
    values = protected.select("row_key", "text", F.xxhash64("text").alias("text_hash"), F.explode("spans").alias("span")).select(
        "row_key", "text_hash", F.concat_ws(":", "span.kind", F.lower("span.value")).alias("value"),
        F.array_distinct(_near(F.col("text"), F.col("span"), words)).alias("near")).distinct().checkpoint()
    total = F.broadcast(docs.agg(F.count(F.lit(1)).alias("n_docs")))  # one row
    rarity = F.greatest(F.col("n_docs"), F.col("n_value") + 1) / F.col("n_value")
    # A word in more than ``most`` documents cannot reach the threshold, even if all documents of the value have it.
    per_value = values.groupBy("value", "row_key").agg(F.lit(1).alias("x")).groupBy("value").agg(F.count("x").alias("n_value")).crossJoin(
        total).select("value", "n_value", rarity.alias("rarity"), (F.col("n_value") * rarity ** (1 - threshold) * (1 + 1e-9)).alias("most"))
    per_word = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).checkpoint()
    often = values.groupBy("value", "text_hash").agg(F.lit(1).alias("x")).groupBy("value").agg(F.count("x").alias("n")).where(
        F.col("n") >= contexts).join(per_value, "value").select("value", "most")
    rows = values.join(often, "value").groupBy("row_key").agg(
        F.collect_set(F.struct("value", "most")).alias("values"), F.max("most").alias("most")).checkpoint()
    # Only words that are rare enough meet the values of their text.
    words_of = protected.join(rows, "row_key").dropDuplicates(["row_key"]).select(
        "values", "most", F.explode(_surrounded(_without(F.col("text"), F.col("spans")), words)).alias("at")).select(
        "values", "most", "at.*").join(per_word, "word").where("n_word <= most").select(
        "word", "near", "first", "n_word", F.inline("values")).where("n_word <= most")
    beside = values.select("value", "near", F.explode("near").alias("word")).groupBy("value", "word", "near").agg(F.count(F.lit(1)).alias("n"))
    anywhere = words_of.groupBy("value", "word", "near").agg(F.sum("first").alias("n"))
    enough = [found.groupBy("value", "word").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("n_contexts")).where(
        F.col("n_contexts") >= contexts).drop("n_contexts") for found in (beside, anywhere)]
    pairs = enough[0].unionByName(enough[1]).groupBy("value", "word").agg(F.max("n_both").alias("n_both"))
    share = 1 + F.log(F.least(F.col("n_both") / F.col("n_word"), F.lit(1.0))) / F.log("rarity")
    revealing = pairs.join(per_word, "word").join(per_value, "value").select(
        "value", "word", share.alias("share")).where(F.col("share") >= threshold)
    return values.select("row_key", "value").join(revealing, "value").groupBy("row_key", "word").agg(
        F.max("share").alias("share")).groupBy("row_key").agg(*(
            F.array_join(F.sort_array(F.collect_list(F.when(wanted, F.col("word")))), "|").alias(name)
            for name, wanted in (("general", F.col("share") < 1), ("remove", F.col("share") >= 1))))


def find_personal_data(docs: DataFrame, into: str, text_col: str = "text", words: int = 5, threshold: float = 0.8,
                       contexts: int = 3, broadcast_chars: int = 4 << 20) -> DataFrame:
    """``docs`` and a column ``into`` with the spans ``(start, kind_no, end, kind, value)`` of each whole text.

    Kinds are email, ip, card and phone, whose matches are always there, and
    general and remove, words that reveal one of the document's own values;
    such words are left out where they overlap a match. Offsets count code
    points, ends are exclusive, and spans are ordered by start and kind. Null
    and empty texts have none. Rows are judged one by one, also repeated ones;
    a document without a protected value keeps all its words.
    """
    text, key, general, remove = column(text_col).cast("string"), *(free_name(docs, c) for c in ("row_key", "general", "remove"))
    row_key = row_hash(docs, F.length(text))
    words_of = revealing_words(docs, text_col, row_key, words, threshold, contexts).withColumnsRenamed(
        {"row_key": key, "general": general, "remove": remove}).checkpoint()
    chars = words_of.agg(F.sum(F.length(general) + F.length(remove) + 16)).first()[0] or 0
    marked = with_patterns(docs, text, into).withColumn(key, row_key).join(
        F.broadcast(words_of) if chars <= broadcast_chars else words_of, key, "left")

    def hints(words_col: str, kind: str, kind_no: int) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), column(words_col), F.lit(r")(?!\p{L})"))
        spans = _located(text, F.regexp_extract_all(text, pattern, F.lit(0)), pattern, kind, kind_no)
        return F.when(F.length(column(words_col)) > 0, F.filter(spans, lambda s: ~F.exists(
            column(into), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))).otherwise(F.array().cast(_SPANS))

    return marked.select(*(column(c) for c in docs.columns), F.when(F.col(general).isNull(), column(into)).otherwise(
        F.array_sort(F.concat(column(into), hints(general, "general", 4), hints(remove, "remove", 5)))).alias(into))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, and words to be removed left out."""
    def step(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        part = F.concat(done["text"], F.substring(text, done["end"] + 1, span["start"] - done["end"]), label)
        return F.struct(F.when(span["start"] >= done["end"], part).otherwise(done["text"]).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), step,
        lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))))


def span_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_terms)`` for every document.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` is the
    digest of that list without the revealing words, to compare runs by.
    """
    found = find_personal_data(docs.select("doc_id", "text"), "found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind_no"] < len(PATTERNS))
    return found.select("doc_id", *(
        F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(base)).cast("long").alias("n_terms"))
