"""Find leaked credentials in texts, by built-in Spark functions alone.

Three kinds count by themselves: a value assigned to a name such as `password` or `api_key`, an
access identifier (`AKIA...`), and a long hexadecimal run. Other parts of credentials are too
common to report alone: a bare 40-character key, a service address, a user name. Those count
only where parts that complete each other lie together: secrets are joined with identifiers and
endpoints whose interval, widened by a reach, meets theirs within the same paragraph. One sweep over the parts in order, forth and back, finds these joins.

Everything happens within a row, so texts aren't shuffled. Only texts with a part at all get
past the patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that count by themselves: pattern, group that holds the secret, fewest characters of it.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Short runs of these digits are in most words, so the pattern itself leaves them out.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
#: Kinds that count only near a part of another role.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-]|\.[A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"(?<![A-Za-z0-9])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9][^\s\"'<>]{3,}+", 0, 8),
    "identity": (r"""(?<![A-Za-z0-9_])(?i:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,}+)""", 1, 3),
}
KINDS = STRONG | WEAK
#: What a part adds to a usable credential.
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identity", "identity": "identity", "endpoint": "endpoint"}
#: Ends a paragraph; parts on its two sides don't belong together.
BREAK = r"\n[ \t\r]*\n"
#: Characters between two parts that can still belong together.
REACH = 400

_NO_SPANS = "cast(array() as array<struct<start:int,rank:int,stop:int,kind:string>>)"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches in order; positions count code points from 0, `stop` is exclusive.

    What lies between the matches gives their places.
    """
    rank = [*KINDS, kind].index(kind)
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else match
    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(match)), F.zip_with(
        match, part, lambda m, p: F.struct(F.length(m).alias("size"), (F.length(p) >= least).alias("counts"))),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m["size"].alias("size"), m["counts"].alias("counts")))

    def step(s: Column, p: Column) -> Column:
        start, stop = s["at"] + p["gap"], s["at"] + p["gap"] + p["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"))
        return F.struct(stop.alias("at"), F.when(p["counts"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.expr(_NO_SPANS).alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.expr(_NO_SPANS))


def _role(span: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[span["kind"]]


def _linked(parts: Column, forth: bool) -> Column:
    """Weak parts that complete one within reach before them (or behind them): one of the two is a secret."""
    start = F.struct(F.expr(_NO_SPANS).alias("found"), *[F.lit(None).cast("int").alias(r) for r in sorted(set(ROLES.values()))])

    def step(s: Column, p: Column) -> Column:
        ends = p["kind"] == "break"
        near = lambda edge: F.coalesce((p["start"] - edge if forth else edge - p["stop"]) <= REACH, F.lit(False))
        others = [near(s[r]) & ((_role(p) == "secret") != (r == "secret")) for r in sorted(set(ROLES.values()))]
        joined = p["kind"].isin(*WEAK) & (others[0] | others[1] | others[2])
        edge = p["stop"] if forth else p["start"]
        return F.struct(F.when(joined, F.concat(s["found"], F.array(p))).otherwise(s["found"]).alias("found"),
                        *[F.when(ends, F.lit(None).cast("int")).when(_role(p) == r, edge).otherwise(s[r]).alias(r) for r in sorted(set(ROLES.values()))])

    return F.aggregate(parts if forth else F.reverse(parts), start, step, lambda s: s["found"])


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs` with `secrets` and `linked_secrets`.

    Both are arrays of `start`, `rank`, `stop` and `kind`, ordered by start, then kind: the
    findings that count by themselves, and those that count by the parts around them. A weak
    part inside a strong finding isn't reported again. NULL and empty texts have no findings.
    Columns of `docs` that bear a result's name are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    strong = F.array_sort(F.concat(*[_spans(text, kind, *rule) for kind, rule in STRONG.items()]))
    found = docs.withColumn("secrets", strong)
    weak = F.concat(*[_spans(text, kind, *rule) for kind, rule in WEAK.items()])
    apart = F.filter(weak, lambda w: ~F.exists("secrets", lambda s: (s["start"] <= w["start"]) & (w["stop"] <= s["stop"])))
    found = found.withColumn("linked_secrets", apart)
    parts = F.array_sort(F.concat("secrets", "linked_secrets", _spans(text, "break", BREAK)))
    linked = F.array_sort(F.array_union(_linked(parts, True), _linked(parts, False)))
    alone = (F.size("linked_secrets") == 0) | (F.size("secrets") + F.size("linked_secrets") < 2)
    return found.withColumn("linked_secrets", F.when(alone, F.expr(_NO_SPANS)).otherwise(linked))


def written(spans: Column) -> Column:
    """Findings as `kind:start:stop`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
