"""Finding credentials in texts, and telling live ones from copied examples.

Patterns find candidates. How far each candidate's value has spread over the
corpus then tells what it is: a value found with many owners is an example
that people copy, a value that one owner alone uses looks live. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from alertlake.llm.batches import ROW_KEY, saved, with_row_key

#: Values assigned to a name that says they are secret; group 2 is the value.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds in the order in which they are listed, with the patterns of their values.
BASE_KINDS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}

#: Kinds whose spans count only if one owner has the value: tokens with a
#: provider's prefix, signed web tokens and private key headers.
OWNED_KINDS = {
    "service": r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|hf_|npm_)[A-Za-z0-9_-]{16,}",
    "signed": r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "block": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{16,}",
}

KINDS = {**BASE_KINDS, **OWNED_KINDS}
LEAST_ASSIGNED = 8


def find_matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (skipped, value), where
    skipped is the number of code points since the match before; NULL if there
    are none."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda m, b: F.struct(F.length(b).alias("skipped"), m.alias("value")))
    return F.when(text.rlike(pattern), pairs)


def scan_secrets(docs: DataFrame, repository: str | None, owner: str, most_owners: int = 2) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns ``doc_id``, ``row_key`` and ``spans``, an array of (start, kind, end, live,
    base) in order of start and kind; it is empty for texts without secrets.
    A value found with more than ``most_owners`` different values of ``owner``,
    or in more than ten repositories an owner, is a copied example; ``live`` is
    true for the others. Without a ``repository`` column, owners alone decide:
    one owner's documents may repeat a live value any number of times. Spans of the kinds in ``OWNED_KINDS`` are kept only if
    live. NULL owners and repositories count as one each.
    """
    rows = with_row_key(docs).select(
        "doc_id", ROW_KEY, "text", (F.col(repository) if repository else F.lit(None)).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Matches with their places in the text go to storage, texts don't.
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), find_matches(F.coalesce("text", F.lit("")), p).alias("matches")) for k, p in KINDS.items()))
    found = saved(rows.select("doc_id", ROW_KEY, "row", "repository", "owner", F.filter(kinds, lambda k: k.matches.isNotNull()).alias("found")), "secrets")
    matches = found.select("row", "repository", "owner", F.explode("found").alias("found"))
    matches = matches.select("row", "repository", "owner", "found.kind", F.posexplode("found.matches").alias("n", "match"))
    end = F.sum(F.col("match.skipped") + F.length("match.value")).over(Window.partitionBy("row", "kind").orderBy("n"))
    assigned = F.regexp_extract("match.value", ASSIGNED, 2)
    secret = F.when(F.col("kind") == "assign", assigned).otherwise(F.col("match.value"))
    spans = matches.select(
        "row", "repository", "owner", "kind", (end - F.length("match.value")).alias("start"), end.alias("end"),
        F.sha2(secret, 256).alias("secret"), (F.length(secret) >= LEAST_ASSIGNED).alias("long"),
    ).where("long")
    spans = saved(spans, "secrets")

    # Each value once per owner and repository, then counts: no value's rows meet in one task.
    uses = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = uses.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= 10 * F.col("owners"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    judged = spans.join(spread, "secret").select(
        "row", F.struct("start", order.alias("order"), "kind", "end", live.alias("live"), F.col("kind").isin(*BASE_KINDS).alias("base")).alias("span")
    )
    by_row = judged.where("span.base OR span.live").groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,order:bigint,kind:string,end:bigint,live:boolean,base:boolean>>")
    return found.select("doc_id", ROW_KEY, "row").join(by_row, "row", "left").select("doc_id", ROW_KEY, F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, repository: str | None, owner: str, mask: str = "[secret]") -> DataFrame:
    """All columns of ``docs`` with every secret in ``text`` replaced by
    ``mask``. Texts without secrets stay as they are and where they are: only
    those that a pattern matches are shuffled."""
    suspect = F.coalesce(reduce(Column.__or__, (F.col("text").rlike(p) for p in KINDS.values())), F.lit(False))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    suspects = saved(docs.where(suspect).select("doc_id", "text", whole.alias("whole")), "secrets")
    named = {"owner": F.col("whole").getField(owner), **({"repository": F.col("whole").getField(repository)} if repository else {})}
    found = scan_secrets(suspects.select("doc_id", "text", *(c.alias(n) for n, c in named.items())), repository and "repository", "owner")
    found = found.where(F.size("spans") > 0).dropDuplicates([ROW_KEY])
    marked = with_row_key(suspects).join(found.select(ROW_KEY, "spans"), ROW_KEY, "left")

    def replace(done: Column, span: Column) -> Column:
        # A span that begins inside the one before adds only what lies beyond it.
        between = F.col("text").substr(done.at + 1, F.greatest(span.start - done.at, F.lit(0)).cast("int"))
        text = F.when(span.start >= done.at, F.concat(done.text, between, F.lit(mask))).otherwise(done.text)
        return F.struct(text.alias("text"), F.greatest(done.at, span.end.cast("int")).alias("at"))

    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate("spans", begun, replace, lambda done: F.concat(done.text, F.col("text").substr(done.at + 1, F.length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked)
    changed = marked.select(*(text.alias(c) if c == "text" else F.col("whole").getField(c).alias(c) for c in docs.columns))
    return docs.where(~suspect).unionByName(changed)
