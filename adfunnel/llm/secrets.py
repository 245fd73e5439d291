"""Secret scan with corpus-wide ownership: who else has the same credential?

Candidates are found in every text by pattern. The SHA-256 of each value is then counted over the
whole corpus by distinct repositories and owners. A value that several owners carry is a copied
example; one that fewer owners have, and that looks random, is likely a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import spread_join, written

#: Patterns by kind, in order of listing. Matches are leftmost and don't overlap within a kind.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
#: Any long run of key characters. Reported only if it looks live and is no copied example.
LONG_TOKEN = r"[A-Za-z0-9+/_-]{24,}"
KINDS = ["assign", "access", "hex", "live"]
MIN_ASSIGNED = 8

#: From so many owners on, a value is a copied example.
EXAMPLE_OWNERS = 3
#: A live-looking value has so many different characters, a digit among them.
MIN_DIFFERENT = 10

_SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def _matches(text: Column, kind: str, pattern: str, value_group: int = 0, gate: str | None = None) -> Column:
    """Spans of a pattern in a text, in code points. The parts between the matches give the positions.
    `gate` is a cheaper or equal pattern that every text with a match has."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    number = F.lit(KINDS.index(kind))

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    placed = F.aggregate(found, start, place, lambda done: done["spans"])
    placed = F.filter(placed, lambda s: s["value"].isNotNull())  # what follows the last match
    return F.when(text.rlike(gate or pattern), placed).otherwise(F.array().cast(f"array<{_SPAN}>"))


def looks_live(value: Column) -> Column:
    return value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DIFFERENT)


def candidates(text: Column) -> Column:
    """All spans of a text that may be secrets, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, "assign", ASSIGNED, 2), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    mixed = F.filter(_matches(text, "live", LONG_TOKEN),
                     lambda s: s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]") & looks_live(s["value"]))
    return F.array_sort(F.concat(assigned, _matches(text, "access", ACCESS_KEY),
                                 _matches(text, "hex", HEX_KEY), mixed))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value: `digest, n_repos, n_owners`. Rows are made
    distinct before they are counted, so a value that fills the corpus costs one row per repository."""
    seen = found.select("digest", "repo", "owner").distinct()
    return seen.groupBy("digest").agg(F.count_distinct(F.struct("owner", "repo")).alias("n_repos"),
                                      F.count_distinct(F.struct("owner")).alias("n_owners"))


def find_secrets(docs: DataFrame, owner_cols: list[str], repo_cols: list[str], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For every row its id and `secrets`, an array of (start, kind, end, digest, n_repos, n_owners,
    live) by start. The values themselves are not kept.

    `owner_cols` name an owner, `repo_cols` a repository of that owner; nulls count as one owner.
    Null and empty texts have no secrets. Repeated rows each get their own result.
    """
    spans = F.transform(candidates(docs[text_col]), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("digest"), looks_live(s["value"]).alias("live")))
    scanned = written(docs.select(
        docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
        F.struct(*[docs[c].cast("string") for c in owner_cols]).alias("owner"),
        F.struct(*[docs[c].cast("string") for c in repo_cols]).alias("repo"), spans.alias("spans")), "secrets")

    each = scanned.select("row", "owner", "repo", F.explode("spans").alias("span"))
    each = each.select("row", "owner", "repo", "span", F.col("span.digest").alias("digest"))
    judged = spread_join(each, ownership(each), "digest", F.col("row"))
    live = F.col("span.live") & (F.col("n_owners") < EXAMPLE_OWNERS)
    judged = judged.where((F.col("span.kind") < KINDS.index("live")) | live)
    secret = F.struct("span.start", "span.kind", "span.end", "digest", "n_repos", "n_owners", live.alias("live"))
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    return (scanned.select("id", "row").join(by_row, "row", "left")
            .select(F.col("id").alias(id_col), "secrets"))


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and span lists of what `find_secrets` returned: `n_assign`, `n_access`, `n_hex`,
    `base_sha256` (of the spans of these three kinds), `spans` (of all), `n_live` and `n_example`."""
    names = F.array(*map(F.lit, KINDS))
    secrets = F.col("secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter(secrets, lambda s: s["kind"] < KINDS.index("live"))
    some = F.col("secrets").isNotNull()
    count = lambda n: F.when(some, n).otherwise(F.lit(0).cast("long"))
    return found.select(
        id_col, *[count(of_kind(k)).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.when(some, listed(base)).otherwise(""), 256).alias("base_sha256"),
        F.when(some, listed(secrets)).otherwise("").alias("spans"),
        count(F.size(F.filter(secrets, lambda s: s["live"])).cast("long")).alias("n_live"),
        count(F.size(F.filter(secrets, lambda s: s["n_owners"] >= EXAMPLE_OWNERS)).cast("long")).alias("n_example"))
