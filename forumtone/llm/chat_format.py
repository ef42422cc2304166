"""Chat records of any known layout as canonical turns, and turns as one training text."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F, types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with certain field paths turn into turns.

    ``turns`` lists (role, field) pairs of a flat record, or one
    (role field, text field) pair of the elements of the array ``items``.
    Fields in ``optional`` may be missing from a record.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    items: str | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[tuple[str, ...]]:
        """The path sets this layout accepts, one for each choice of optional fields."""
        if self.items:
            fields = [f"{self.items}.{name}" for name in self.turns[0]]
            return [(self.items, *some) for n in range(3) for some in combinations(fields, n)]
        fixed = [field for _, field in self.turns if field not in self.optional]
        return [(*fixed, *some) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]

    def expression(self, columns: list[str]) -> Column | None:
        """The turns of a record as a column, or None if the table lacks the fields."""
        if self.items:
            role, text = self.turns[0]
            return F.transform(self.items, lambda x: F.struct(x[role].alias("role"), x[text].alias("text"))) \
                if self.items in columns else None
        known = [F.when(F.col(field).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(field).alias("text")))
                 for role, field in self.turns if field in columns]
        return F.array_compact(F.array(*known)) if known else None


LAYOUTS = (
    Layout("messages", (("role", "content"),), items="messages"),
    Layout("conversations", (("from", "value"),), items="conversations"),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
)

# Names some layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant"}


def present_paths(schema: T.StructType, known: set[str]) -> Column:
    """Sorted list of the record's known field paths that hold a value."""
    def filled(name: str):
        return lambda item: item[name].isNotNull()

    found = []
    for field in schema:
        if field.name not in known:
            continue
        found.append(F.when(F.col(field.name).isNotNull(), F.lit(field.name)))
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            for inner in field.dataType.elementType.names:
                if f"{field.name}.{inner}" in known:
                    found.append(F.when(F.exists(field.name, filled(inner)), F.lit(f"{field.name}.{inner}")))
    return F.array_sort(F.array_compact(F.array(*found))) if found else F.array().cast("array<string>")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to chat records.

    A table read from mixed sources has the fields of all of them, and each
    record fills those of its own layout. The digest of the filled field paths
    picks the mapping. Other columns take no part. A record of an unknown
    layout keeps null turns, so it can be counted and a mapping declared. Null
    roles and texts count as empty.
    """
    known = {path for layout in layouts for paths in layout.paths() for path in paths}
    paths = present_paths(records.schema, known)
    marked = records.withColumn("fingerprint", F.xxhash64(F.array_join(paths, "\n")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        mapped = layout.expression(records.columns)
        if mapped is None:
            continue
        prints = [F.xxhash64(F.lit("\n".join(sorted(p)))) for p in layout.paths()]
        fits = F.col("fingerprint").isin(prints)
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, mapped.cast(TURNS)).otherwise(turns)
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return marked.withColumns({"layout": name, "turns": F.transform(turns, lambda t: F.struct(
        F.coalesce(role[t["role"]], t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))})


# A turn is <turn>role<turn/>text</turn> and a line feed. Inside roles and
# texts, whatever looks like a mark gets one more backslash after its "<".
OPEN, MIDDLE, CLOSE = "<turn>", "<turn/>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_turns(chats: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add ``formatted`` (one text per chat) and ``loss_spans`` to rows with ``turns``.

    A span (start, length), counted in characters from 0, covers the text of
    one turn by the role ``learn``; the loss is taken there only. Null turns
    give a null text.
    """
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == learn).alias("learn")))
    spans = "array<struct<start:bigint,length:bigint>>"

    def add(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.length(t["head"]), F.length(t["text"]).cast("bigint")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(CLOSE)).alias("at"),
                        F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(spans).alias("spans"))
    return chats.withColumn("_marked", marked).withColumns({
        "formatted": F.array_join(F.transform("_marked", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), ""),
        "loss_spans": F.aggregate("_marked", start, add, lambda done: done["spans"]),
    }).drop("_marked")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.regexp_extract(part, f"(?s)^{OPEN}(.*?){MIDDLE}", 1)).alias("role"),
        unescape(F.regexp_extract(part, f"(?s)^{OPEN}.*?{MIDDLE}(.*)$", 1)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def gather_turns(rows: DataFrame) -> DataFrame:
    """Chats stored as a row per turn (conv_id, turn, role, text) as records with ``messages``.

    Turns that share a number are ordered by role and text.
    """
    message = F.struct("turn", F.col("role").alias("role"), F.col("text").alias("content"))
    messages = F.array_sort(F.collect_list(message))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))


def formatted_digest(rows: DataFrame) -> DataFrame:
    """Format the chats of a turn table and digest what reads back from the result."""
    done = format_turns(canonical_turns(gather_turns(rows)))
    turns = read_turns(F.col("formatted"))
    learnt = loss_text(F.col("formatted"), F.col("loss_spans"))
    whole = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", "formatted", turns.alias("_turns"), learnt.alias("_learnt")).select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("_learnt").cast("bigint").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
