"""Dropping boilerplate lines: templates that recur across unrelated documents. DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored

#: Leading tokens that a template fixes.
DEPTH = 3
#: Parts of the remaining tokens, one of which may vary, in lines of so many tokens or more.
PARTS, LEAST_TOKENS = 3, 9
#: Shorter lines fix fewer leading tokens, and one token after them may vary.
SHORT_DEPTH = 2
#: Unrelated documents that must share a template.
MIN_DOCS = 10
#: Lines of fewer than LEAST_TOKENS tokens also recur by chance: this share of all documents must have their template.
SHORT_LINE_SHARE = 1 / 2000


def _tokens(line: Column) -> Column:
    """Tokens of a line; fields with a digit become one wildcard."""
    masked = F.regexp_replace(F.trim(line), r"(?<!\S)[^\s\d]*+\d\S*", "<*>")
    return F.split(masked, r"\s+")


def _templates(tokens: Column) -> Column:
    """The length of a line with its first and last tokens, and its templates."""
    count = F.size(tokens)
    head = F.xxhash64(F.slice(tokens, 1, DEPTH)).alias("head")
    tail = F.xxhash64(F.slice(tokens, F.greatest(count - DEPTH + 1, F.lit(1)), DEPTH)).alias("tail")
    width = F.ceil((count - DEPTH) / PARTS).cast("int")

    def without(part: int) -> Column:
        before = F.slice(tokens, 1, DEPTH + part * width)
        after = F.slice(tokens, DEPTH + (part + 1) * width + 1, count)
        return F.xxhash64(F.lit(part), count, before, after)

    def without_token(at: Column) -> Column:
        return F.xxhash64(at, count, F.slice(tokens, 1, at - 1), F.slice(tokens, at + 1, count))

    short = F.transform(F.sequence(F.lit(SHORT_DEPTH + 1), F.greatest(count, F.lit(SHORT_DEPTH + 1))), without_token)
    found = F.when(count >= LEAST_TOKENS, F.array(*[without(p) for p in range(PARTS)])).when(count > SHORT_DEPTH, short)
    # A lone number or sign is a cell of a table or a bracket of code, not a template.
    found = found.when(F.array_join(tokens, " ").rlike(r"\p{L}"), F.array(F.xxhash64(F.lit(0), tokens)))
    return F.struct(F.struct(count.alias("count"), head, tail).alias("ends"), found.alias("keys"))


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, short_line_share: float = SHORT_LINE_SHARE
) -> DataFrame:
    """Remove lines whose template recurs in ``min_docs`` or more unrelated documents.

    Short lines such as ``return None`` or a word of dialogue are common without
    being boilerplate, the more so the larger the corpus.  Theirs must recur in
    ``short_line_share`` of all documents as well.

    Lines are parsed by a tree of fixed depth: token count, then the leading
    tokens.  Fields with digits are wildcards, and one third of the remaining
    tokens may vary, in short lines one token, so ``Posted by Anna`` and
    ``Posted by Tom`` meet in one template.  Lines of one or two tokens must
    agree in full.  Copies of a document are no boilerplate: however many there
    are, they count once.  Documents are copies if, apart from the line in question, their
    longest lines begin or end alike, so an edit in one place does not make
    them unrelated.

    Returns the input columns with the shorter ``text``, plus ``n_lines`` and
    ``n_dropped`` (existing columns of these names are replaced).  Blank lines
    and lines of one or two tokens without a letter stay.  A null text stays null and has no lines.  ``doc_id`` names a
    document: rows that share it lose the lines that recur in any of them, and
    rows without it stay as they are.
    """
    lines = F.split("text", "\n", -1)
    parsed = F.transform(F.transform(lines, _tokens), _templates)
    found = docs.where("doc_id IS NOT NULL").select("doc_id", parsed.alias("lines"))
    found = found.select("*", F.array_max("lines.ends").alias("longest"))
    second = F.array_max(F.filter("lines.ends", lambda ends: ends != F.col("longest")))
    found = found.select("doc_id", "longest", second.alias("second"), F.posexplode("lines").alias("at", "line"))
    other = F.when(F.col("line.ends") == F.col("longest"), F.col("second")).otherwise(F.col("longest"))
    short = (F.col("line.ends.count") < LEAST_TOKENS).alias("short")
    found = found.select("doc_id", other.alias("other"), "at", short, F.explode("line.keys").alias("key"))
    found = found.select("doc_id", "other.head", "other.tail", "at", "short", "key")
    found = stored(found, "line-templates")

    kinds = found.groupBy("key", "short", "head").agg(F.min("tail").alias("tail"))
    total = kinds.groupBy("key", "short").agg(F.count_distinct("tail").alias("kinds"))
    least = F.when(F.col("short"), max(min_docs, docs.count() * short_line_share)).otherwise(min_docs)
    recurring = total.where(F.col("kinds") >= least).select("key")
    drops = found.join(recurring, "key").groupBy("doc_id").agg(F.collect_set("at").alias("_drops"))

    joined = docs.drop("n_lines", "n_dropped").join(drops, "doc_id", "left")
    kept = F.filter(lines, lambda line, at: ~F.array_contains(F.col("_drops"), at))
    text = F.when(F.col("_drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    out = joined.withColumn("n_lines", n_lines).withColumn("text", text)
    return out.withColumn("n_dropped", F.greatest(F.size("_drops"), F.lit(0))).select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"
    )
