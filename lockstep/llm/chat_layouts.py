"""Normalize chat records with different layouts into a common turn schema, selecting the mapping by schema fingerprint.

A path identifies a nested field, with ``[]`` denoting array elements: ``messages[].content[].text``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from lockstep.llm.expressions import let, or_empty

TURNS_PER_RECORD = 64
TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Matches one token of Spark's variant schema string: a field name and colon, a container start or end, or a scalar type.
_SCHEMA_TOKEN_PATTERN = (
    r"(?:`(?:[^`]++|``)*+`|\w++): |OBJECT<|ARRAY<|>|[A-Z_]++(?:\([0-9,]++\))?"
)


@dataclass(frozen=True)
class FieldsSource:
    """Builds a single turn with a fixed role by joining the non-empty fields with a blank line.

    No turn is produced if all the fields are null or missing.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        def build_turns(texts: Column) -> Column:
            turn = _turn_struct(
                F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
            )
            return F.when(F.exists(texts, F.isnotnull), F.array(turn)).otherwise(
                F.array().cast(TURNS_SCHEMA)
            )

        return let(
            F.array(*(_text_at(record, path) for path in self.paths)), build_turns
        )


@dataclass(frozen=True)
class MessagesSource:
    """Builds one turn per array element. ``aliases`` renames roles, and a null role or text becomes an empty string."""

    array: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    def turns(self, record: Column) -> Column:
        def build_turn(message: Column) -> Column:
            role = or_empty(_text_at(message, self.role))
            mapped_roles = [
                F.when(role == alias, name) for alias, name in self.aliases.items()
            ]
            return _turn_struct(
                F.coalesce(*mapped_roles, role), or_empty(_text_at(message, self.text))
            )

        return F.transform(_elements_at(record, self.array), build_turn)


@dataclass(frozen=True)
class ChatLayout:
    """The ordered turn sources for one record format. All paths are required except those in ``optional``."""

    name: str
    parts: tuple[FieldsSource | MessagesSource, ...]
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        return F.concat(*(source.turns(record) for source in self.parts))

    def path_sets(self) -> Iterator[frozenset[str]]:
        paths = frozenset(chain.from_iterable(source.paths for source in self.parts))
        for num_omitted in range(len(self.optional) + 1):
            yield from map(paths.difference, combinations(self.optional, num_omitted))


_SYSTEM_SOURCE = FieldsSource("system", ("system",))
DEFAULT_LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content")),
        ("system",),
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content[].text")),
        ("system",),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_SOURCE,
            MessagesSource(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    ChatLayout(
        "contents",
        (MessagesSource("contents", "role", "parts[].text", {"model": "assistant"}),),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_SOURCE,
            FieldsSource("user", ("instruction", "input")),
            FieldsSource("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_SOURCE,
            FieldsSource("user", ("prompt",)),
            FieldsSource("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "question",
        (
            FieldsSource("user", ("context", "question")),
            FieldsSource("assistant", ("answer",)),
        ),
        ("context",),
    ),
)


def normalize_turns(
    df: DataFrame,
    column: str = "record",
    layouts: Sequence[ChatLayout] = DEFAULT_LAYOUTS,
) -> DataFrame:
    """Extract the turns from each record, which may be a JSON string, a variant or a struct. Does not shuffle.

    A record's fingerprint hashes only the paths used by at least one layout, so extra fields and field order are
    ignored. The fingerprint selects the layout with exactly those paths.

    Adds a ``chat`` struct, replacing any existing column of that name, with ``paths``, ``fingerprint``, ``layout``
    and ``turns``. Layout and turns are null if the record is null, is invalid JSON, exceeds Spark's variant size
    limit, or matches no layout; group those rows by ``paths`` to find missing mappings. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    layout_entries = [
        (paths, layout.name) for layout in layouts for paths in layout.path_sets()
    ]
    if len(dict(layout_entries)) < len(layout_entries) or len(
        {layout.name for layout in layouts}
    ) < len(layouts):
        raise ValueError("two layouts have the same name or the same paths")
    known_paths = F.lit(sorted(frozenset().union(*dict(layout_entries))))
    map_entries = (
        (_schema_fingerprint(F.lit(list(paths))), F.lit(name))
        for paths, name in layout_entries
    )
    layout_by_fingerprint = F.create_map(*chain.from_iterable(map_entries))

    def parse_record(record: Column, paths: Column) -> Column:
        def build_chat_struct(fingerprint: Column) -> Column:
            name = F.try_element_at(layout_by_fingerprint, fingerprint)
            turns = (
                F.when(name == layout.name, layout.turns(record)) for layout in layouts
            )
            fields = {
                "paths": paths,
                "fingerprint": fingerprint,
                "layout": name,
                "turns": F.coalesce(*turns),
            }
            return F.struct(*(value.alias(key) for key, value in fields.items()))

        return let(
            _schema_fingerprint(F.array_intersect(paths, known_paths)),
            build_chat_struct,
        )

    variant = _as_variant(df, column)
    return df.withColumn(
        "chat",
        let(
            variant,
            lambda record: let(
                field_paths(record), lambda paths: parse_record(record, paths)
            ),
        ),
    )


def group_turns_into_records(
    df: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``record`` per conversation ``part``.

    Each part covers ``turns_per_record`` turn numbers, which spreads a very long conversation across tasks, and parts
    sort in turn order. Null turns sort last, and ties are broken by role and then text. A null role or text becomes
    an empty string, and rows with a null id are grouped as one conversation.
    """
    message = F.struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("content")
    )
    record = F.struct(F.sort_array(F.collect_list(message)).alias("messages"))
    return df.groupBy("conv_id", turn_part_key(turns_per_record).alias("part")).agg(
        record.alias("record")
    )


def turn_part_key(turns_per_record: int) -> Column:
    return F.struct(
        F.col("turn").isNull().alias("is_last"),
        F.floor(F.col("turn") / turns_per_record).alias("number"),
    )


def field_paths(record: Column) -> Column:
    """Return the sorted paths of all leaf values in a variant."""

    def make_state(parents: Column, path: Column, leaf_paths: Column) -> Column:
        return F.struct(
            parents.alias("parents"), path.alias("path"), leaf_paths.alias("found")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        parents = acc["parents"]
        path = acc["path"]
        leaf_paths = acc["found"]
        nested_parents = F.array_prepend(
            parents, F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
        )
        return (
            F.when(token == "OBJECT<", make_state(nested_parents, path, leaf_paths))
            .when(
                token == "ARRAY<",
                make_state(nested_parents, F.concat(path, F.lit("[]")), leaf_paths),
            )
            .when(
                token == ">",
                make_state(F.slice(parents, 2, F.size(parents)), path, leaf_paths),
            )
            .when(
                token.endswith(": "),
                make_state(
                    parents,
                    F.concat(parents[0], F.left(token, F.length(token) - 2)),
                    leaf_paths,
                ),
            )
            .otherwise(make_state(parents, path, F.array_append(leaf_paths, path)))
        )

    tokens = F.regexp_extract_all(
        or_empty(F.schema_of_variant(record)), F.lit(_SCHEMA_TOKEN_PATTERN), 0
    )
    empty_array = F.array().cast("array<string>")
    return F.aggregate(
        tokens,
        make_state(empty_array, F.lit(""), empty_array),
        consume_token,
        lambda acc: F.sort_array(acc["found"]),
    )


def _as_variant(df: DataFrame, column: str) -> Column:
    match df.schema[column].dataType:
        case VariantType():
            return F.col(column)
        case StructType():
            return F.try_parse_json(F.to_json(column, {"ignoreNullFields": "true"}))
        case _:
            return F.try_parse_json(F.col(column).cast("string"))


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _elements_at(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "array<variant>")


def _text_at(record: Column, path: str) -> Column:
    """Extract the string at a path. If the path traverses an array, concatenate the strings from its elements."""
    array_path, separator, element_path = path.partition("[].")
    if not separator:
        return F.try_variant_get(record, f"$.{path}", "string")
    return F.array_join(
        F.transform(
            _elements_at(record, array_path),
            lambda element: _text_at(element, element_path),
        ),
        "",
    )
