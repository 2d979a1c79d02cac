"""Repeated lines, found as templates of a fixed-depth parse tree.

A line goes down the tree by its number of tokens and then by its leading
tokens; tokens with digits (dates, counts, ids) are variable fields and
count as one. In each leaf, words that few of its lines have in their place are
variable too, if enough fixed words remain. Lines with the same fixed tokens
are one template. Templates that recur across documents are boilerplate: their
first line stays and the others are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import corpus

#: Levels of the tree below the token count: leading tokens that name a branch.
DEPTH = 2
#: A word is fixed if at least one in this many lines of its leaf has it in its place.
FIXED_ONE_IN = 10
#: Per cent of fixed tokens that lines with other words must share; below, they are prose.
FIXED_PERCENT = 60
#: Documents that show words to be variable: lines that differ in words are weaker evidence than equal ones.
VARIED_DOCS = 10
#: Bytes from which a line is long whatever its tokens: text without spaces is a single one.
LONG_BYTES = 30
_FIELD = "<*>"


def masked_lines(text: Column) -> Column:
    """The lines of ``text`` as ``line, fixed, bytes``: with all white space as one space, then with their fields masked, and their length."""
    def even(line: Column) -> Column:
        uneven = line.contains("  ") | line.contains("\t") | line.contains("\r")
        return F.struct(F.when(uneven, F.regexp_replace(line, r"[ \t\r\f\x0B]+", " ")).otherwise(line).alias("line"),
                        F.octet_length(F.trim(line)).alias("bytes"))

    def masked(even: Column) -> Column:
        # Tried at the start of each word only: from every letter on, a long word would be read again and again.
        fixed = F.regexp_replace(even["line"], r"(?<!\S)[^\s0-9]*+[0-9]\S*+", _FIELD)
        return F.struct(even["line"].alias("line"), F.trim(F.when(even["line"].rlike("[0-9]"), fixed).otherwise(even["line"])).alias("fixed"),
                        even["bytes"].alias("bytes"))

    return F.transform(F.transform(F.split(text, "\n"), even), masked)


def template(line: Column, fixed: Column) -> tuple[Column, Column]:
    """The number of tokens of a masked line, and its template as a hash."""
    tokens = F.when(fixed == "", 0).otherwise(F.octet_length(fixed) - F.octet_length(F.replace(fixed, F.lit(" "))) + 1)
    # Numbers alone say nothing about a template: such lines recur only as they are.
    return tokens, F.xxhash64(F.when(F.replace(fixed, F.lit(_FIELD), F.lit("")).rlike(r"\S"), fixed).otherwise(F.trim(line)))


def varied_templates(lines: DataFrame, masked: DataFrame) -> DataFrame:
    """``template, varied``: the common template of lines that differ in some words.

    ``lines`` has ``doc_id, template, leaf, long_enough``; ``masked`` is the same with
    the masked lines as ``fixed``, made anew for the few leaves with enough lines of
    several templates. There, each different line is looked into once.
    """
    lines, masked = lines.where("long_enough"), masked.where("long_enough")
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("lines"), F.min("template").alias("low"), F.max("template").alias("high"))
    leaves = corpus.saved(leaves.where((F.col("lines") >= VARIED_DOCS) & (F.col("low") != F.col("high"))).select("leaf"), "leaves")
    uses = corpus.saved(masked.join(leaves, "leaf", "left_semi").groupBy("leaf", "template", "fixed").agg(F.count("*").alias("uses")), "variants")
    leaves = uses.groupBy("leaf").agg(F.sum("uses").alias("lines"), F.count("*").alias("variants")).where("variants > 1")
    words = (uses.select("leaf", "uses", F.posexplode(F.split("fixed", " ")).alias("place", "word"))
             .groupBy("leaf", F.xxhash64("place", "word").alias("word")).agg(F.sum("uses").alias("uses")).where("uses > 1"))
    words = corpus.saved(words.join(leaves, "leaf").where(F.col("uses") * FIXED_ONE_IN >= F.col("lines"))
                         .groupBy("leaf").agg(F.collect_list("word").alias("words")), "words")
    general = F.transform(F.split("fixed", " "), lambda word, place: F.when(F.array_contains("words", F.xxhash64(place, word)), word).otherwise(_FIELD))
    varied = uses.join(words, "leaf").select("template", "leaf", general.alias("general"))
    n_fixed = F.size(F.filter("general", lambda word: word != _FIELD))
    varied = corpus.saved(varied.where(n_fixed * 100 >= F.size("general") * FIXED_PERCENT)
                          .select("template", F.xxhash64("leaf", "general").alias("varied")), "varied")
    # Few lines differ in words only, so the lines need no shuffle to meet them.
    several = varied.groupBy("varied").agg(F.count("*").alias("variants")).where("variants > 1").select("varied")
    varied = corpus.saved(varied.join(several, "varied"), "several")
    spread = (lines.select("doc_id", "template").join(varied, "template").select("varied", "doc_id").distinct()
              .groupBy("varied").agg(F.count("*").alias("docs")).where(F.col("docs") >= VARIED_DOCS).select("varied"))
    return corpus.saved(varied.join(spread, "varied").select("template", "varied"), "templates")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_tokens: int = 4) -> DataFrame:
    """``docs`` without the lines whose template recurs in other documents.

    Long lines, of ``min_tokens`` tokens or 30 bytes, go from the second
    document on, also those that differ in some words if these vary over 10
    documents or more. Shorter ones may recur by chance and go if they are in
    ``min_docs`` documents or more. The first line of each template (smallest
    ``doc_id``, then line) stays, as do blank lines. Adds
    ``n_lines`` and ``n_dropped``; all rows and other columns stay. A null text
    stays null, a text of which nothing is left is empty, and a row without a
    ``doc_id`` stays as it is. Input columns named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    lines = F.split("text", "\n")
    tokens, path = template(F.col("line.line"), F.col("line.fixed"))
    # Masked before they are exploded, so that the filters below don't mask them anew.
    seen = (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(masked_lines(F.col("text"))).alias("at", "line"))
            .select("doc_id", "at", "line.fixed", tokens.alias("tokens"), path.alias("template"), "line.bytes")
            .where("tokens > 0").withColumn("leaf", F.xxhash64("tokens", F.substring_index("fixed", " ", DEPTH)))
            .withColumn("long_enough", F.col("tokens") >= min_tokens)
            .withColumn("long", F.col("long_enough") | (F.col("bytes") >= LONG_BYTES)).drop("bytes", "tokens"))
    # Without their text, which would be a second copy of the corpus.
    masked, seen = seen, corpus.saved(seen.drop("fixed"), "lines")
    seen = (seen.select("doc_id", "at", "template", "long").join(varied_templates(seen, masked), "template", "left")
            .select("doc_id", "at", F.coalesce("varied", "template").alias("template"), "long"))
    # Saved, so that Spark knows its size: few templates recur, and then the lines need no shuffle to meet them.
    recurring = corpus.saved(seen.groupBy("template", "doc_id").agg(F.min("at").alias("at"), F.max("long").alias("long"))
                             .groupBy("template").agg(F.count("*").alias("docs"), F.min(F.struct("doc_id", "at")).alias("first"), F.max("long").alias("long"))
                             .where(F.col("docs") >= F.when(F.col("long"), 2).otherwise(min_docs)).select("template", "first"), "recurring")
    dropped = (seen.join(recurring, "template").where(F.struct("doc_id", "at") != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("at").alias("__dropped")))
    left = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("__dropped", at)), "\n")
    return (docs.join(dropped, "doc_id", "left")
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
            .withColumn("n_dropped", F.coalesce(F.size(F.coalesce("__dropped", F.array().cast("array<int>"))), F.lit(0)))
            .withColumn("text", F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(left))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``data_dir`` without repeated boilerplate lines."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
