"""Vectorized decoding of the live and picks feeds directly into packed array columns.

Spark's JSON parser allocates an object for every entry and number, which dominates job runtime.
Arrow's parser writes to columns instead, but one malformed body fails the whole batch. The Arrow
fast path therefore only receives bodies whose declared fields all have the declared types,
regardless of order and whitespace. All other bodies fall back to `Feed.decode` in the same task,
which is the only place faults are assigned.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from touchline.game import COUNTS, METRICS, STATS
from touchline.sources.feeds import LIVE, OPEN_LIVE, PICKS, SQUAD_OK, Feed

BYTES_PER_READ = 4 << 20

# Maximum undeclared statistic columns per read. Bodies with any others fall back to `Feed.decode`.
MAX_OTHER_COLUMNS = 64

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_INTEGER_PATTERN = "0|-?[1-9][0-9]{0,17}"
_METRIC_PATTERN = r'"(?:-?[0-9]{1,18}(?:\.[0-9]+)?)?"'
_BOOLEAN_PATTERN = "true|false"
_SCALAR_PATTERN = rf'"(?:[^"\\]|\\.)*"|-?[0-9][-+.eE0-9]*|{_BOOLEAN_PATTERN}|null'

# Values whose text round-trips through Arrow unchanged, and their types by first character.
_VERBATIM_PATTERNS = {
    pa.int64(): _INTEGER_PATTERN,
    pa.bool_(): _BOOLEAN_PATTERN,
    pa.string(): r'"[ !#-\[\]-~]*"',
}
_TYPE_BY_FIRST_CHAR = {
    '"': pa.string(),
    "t": pa.bool_(),
    "f": pa.bool_(),
    "": pa.int64(),
}

_PICK_FIELDS = {
    "element": ("id_list", pa.int64()),
    "position": ("my_team_position_list", pa.int32()),
    "multiplier": ("multiplier_list", pa.int32()),
    "is_captain": ("is_captain_list", pa.bool_()),
    "is_vice_captain": ("is_vice_captain_list", pa.bool_()),
}


class _ParseSpec(NamedTuple):
    """How to parse a feed with Arrow.

    `sound` is the regex a body must match to take the fast path, and `entries` is the list field
    to read. `pack` returns a mask of the complete lists and the packed columns for all lists.
    """

    sound: str
    entries: pa.Field
    pack: Callable[[pa.ListArray], tuple[np.ndarray, dict[str, pa.Array]]]


def decode_in_batches(
    feed: Feed, responses: DataFrame, unused: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as `feed.decode`, without `body`, `document` and `unused` columns."""
    drop_columns = ["body", "document", *unused]
    spark_decoded = feed.decode(responses).drop(*drop_columns)
    build_spec = {
        LIVE: _build_live_parse_spec,
        OPEN_LIVE: _build_live_parse_spec,
        PICKS: _build_picks_parse_spec,
    }.get(feed)
    if build_spec is None:
        return spark_decoded
    packed_schema = spark_decoded.drop(*responses.columns, "fault").schema.toNullable()
    packed_type = to_arrow_type(packed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                bodies = chunk["body"].cast(pa.large_binary())
                packed = _parse_packed_columns(
                    bodies, build_spec(bodies, packed_schema.names), packed_type
                )
                unparsed = chunk["body"].take(_mask_to_indices(packed.is_null()))
                chunk = chunk.set_column(
                    chunk.schema.get_field_index("body"), "body", unparsed
                )
                yield chunk.append_column("packed", packed)

    schema = StructType(
        [*responses.schema.toNullable(), StructField("packed", packed_schema)]
    )
    df = feed.decode(responses.mapInArrow(parse_batches, schema))
    is_fallback = isnull("packed")
    merged_columns = {
        name: when(is_fallback, col(name)).otherwise(col("packed")[name])
        for name in packed_schema.names
    }
    df = df.withColumns({"fault": when(is_fallback, col("fault")), **merged_columns})
    return df.drop("packed", *drop_columns)


def _build_live_parse_spec(bodies: pa.Array, columns: Sequence[str]) -> _ParseSpec:
    stats = [stat for stat in STATS if f"{stat}_list" in columns]
    include_other_stats = "other_stats_list" in columns

    def pack(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        raw_stats = lists.values.field("stats")
        values = {"id_list": lists.values.field("id")}
        for stat in stats:
            column = raw_stats.field(stat)
            if stat in METRICS:
                column = pc.if_else(pc.equal(column, ""), None, column).cast(
                    pa.float64()
                )
            values[f"{stat}_list"] = column
        packed = {
            name: pa.ListArray.from_arrays(lists.offsets, values[name])
            for name in values
        }
        if include_other_stats:
            packed["other_stats_list"] = _build_other_stats(lists, raw_stats)
        return _has_required_fields(lists, raw_stats), packed

    stat_patterns = {
        stat: f"{_INTEGER_PATTERN if stat in COUNTS else _METRIC_PATTERN}|null"
        for stat in STATS
    }
    other_types = _infer_other_stat_types(bodies) if include_other_stats else {}
    stat_patterns |= {
        name: _VERBATIM_PATTERNS[dtype] for name, dtype in other_types.items()
    }
    entry_pattern = _build_object_pattern(
        {
            "id": f"{_INTEGER_PATTERN}|null",
            "stats": _build_object_pattern(
                stat_patterns, skip_others=not include_other_stats
            ),
        }
    )
    types = {
        stat: pa.int64() if stat in COUNTS else pa.string() for stat in stats
    } | other_types
    entries_type = pa.list_(pa.struct({"id": pa.int64(), "stats": pa.struct(types)}))
    return _ParseSpec(
        _build_body_pattern("elements", entry_pattern),
        pa.field("elements", entries_type),
        pack,
    )


def _infer_other_stat_types(bodies: pa.Array) -> dict[str, pa.DataType]:
    """Infer the names and types of undeclared statistics from the first entry of each body."""
    first_stats = pc.extract_regex(
        bodies, r'"stats"\s*:\s*\{(?P<members>[^}]*)'
    ).drop_null()
    members = b",".join(first_stats.field("members").to_pylist()).decode("latin-1")
    counts = Counter(
        re.findall(r'"(\w{1,64})"\s*:\s*(?:(["tf])|[-\d])', members, re.ASCII)
    )
    undeclared = [
        (name, first_char)
        for (name, first_char), _ in counts.most_common()
        if name not in STATS
    ]
    return {
        name: _TYPE_BY_FIRST_CHAR[first_char]
        for name, first_char in reversed(undeclared[:MAX_OTHER_COLUMNS])
    }


def _build_other_stats(lists: pa.ListArray, raw_stats: pa.StructArray) -> pa.ListArray:
    """Build a map of undeclared statistics per entry. A body with none gets an empty list."""
    names = sorted({field.name for field in raw_stats.type} - set(STATS))
    values = pa.chunked_array(
        [raw_stats.field(name).cast(pa.string()) for name in names], pa.string()
    )
    is_present = values.is_valid().to_numpy().reshape(len(names), len(raw_stats))
    entry_indices, name_indices = np.nonzero(is_present.T)
    maps = pa.MapArray.from_arrays(
        np.searchsorted(entry_indices, np.arange(len(raw_stats) + 1)),
        pa.array(names, pa.string()).take(name_indices),
        values.combine_chunks().take(name_indices * len(raw_stats) + entry_indices),
    )
    input_offsets = lists.offsets.to_numpy()
    sizes = np.diff(input_offsets)
    has_other_stats = np.diff(np.searchsorted(entry_indices, input_offsets)) > 0
    offsets = np.append(0, np.cumsum(sizes * has_other_stats))
    return pa.ListArray.from_arrays(
        offsets, maps.filter(np.repeat(has_other_stats, sizes))
    )


def _build_picks_parse_spec(*_) -> _ParseSpec:
    def pack(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        values = {
            name: lists.values.field(key) for key, (name, _) in _PICK_FIELDS.items()
        }
        packed = {
            name: pa.ListArray.from_arrays(lists.offsets, values[name])
            for name in values
        }
        packed["verdict"] = pa.repeat(SQUAD_OK, len(lists))
        return _has_required_fields(lists, *values.values()), packed

    types = {key: dtype for key, (_, dtype) in _PICK_FIELDS.items()}
    pick_pattern = _build_object_pattern(
        {
            key: _BOOLEAN_PATTERN if dtype == pa.bool_() else _INTEGER_PATTERN
            for key, dtype in types.items()
        }
    )
    entries_field = pa.field("picks", pa.list_(pa.struct(types)))
    return _ParseSpec(
        _build_body_pattern(entries_field.name, pick_pattern), entries_field, pack
    )


def _has_required_fields(lists: pa.ListArray, *fields: pa.Array) -> np.ndarray:
    """Return a mask of the non-empty lists that have no nulls in any of `fields`."""
    offsets = lists.offsets.to_numpy()
    is_complete = np.diff(offsets) > 0
    for field in fields:
        null_indices = pc.indices_nonzero(field.is_null()).to_numpy()
        is_complete[np.searchsorted(offsets, null_indices, side="right") - 1] = False
    return is_complete


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `BYTES_PER_READ` to limit the reader's memory use."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["body"]).fill_null(0).to_numpy()
    )
    _, starts = np.unique(cumulative_bytes // BYTES_PER_READ, return_index=True)
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def _mask_to_indices(mask: pa.BooleanArray) -> pa.Array:
    return pc.if_else(mask, np.arange(len(mask)), None)


def _parse_packed_columns(
    bodies: pa.Array, spec: _ParseSpec, packed_type: pa.StructType
) -> pa.StructArray:
    """Parse each body into packed columns, or null if it must fall back to `Feed.decode`."""
    eligible_indices = pc.indices_nonzero(
        pc.match_substring_regex(bodies, spec.sound)
    ).to_numpy()
    chunks = [pa.nulls(1, packed_type)]
    take_indices = np.zeros(len(bodies), int)
    offset = 1
    for row_indices, lists in _read_entry_lists(bodies, eligible_indices, spec):
        is_complete, columns = spec.pack(lists)
        typed_columns = [columns[field.name].cast(field.type) for field in packed_type]
        chunks.append(
            pa.StructArray.from_arrays(typed_columns, fields=list(packed_type))
        )
        take_indices[row_indices[is_complete]] = offset + np.flatnonzero(is_complete)
        offset += len(row_indices)
    return pa.concat_arrays(chunks).take(take_indices)


def _read_entry_lists(
    bodies: pa.Array, row_indices: np.ndarray, spec: _ParseSpec
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Parse the bodies at `row_indices`, bisecting on failure to skip any that Arrow rejects."""
    if not len(row_indices):
        return
    payload = b"\n".join(
        [*bodies.take(row_indices).to_numpy(zero_copy_only=False), b""]
    )
    read_options = pj.ReadOptions(use_threads=False, block_size=len(payload) + 1)
    parse_options = pj.ParseOptions(
        pa.schema([spec.entries]), unexpected_field_behavior="ignore"
    )
    try:
        table = pj.read_json(pa.BufferReader(payload), read_options, parse_options)
    except pa.ArrowInvalid:
        if len(row_indices) > 1:
            for half in np.array_split(row_indices, 2):
                yield from _read_entry_lists(bodies, half, spec)
    else:
        yield row_indices, table[spec.entries.name].combine_chunks()


def _build_body_pattern(field_name: str, entry_pattern: str) -> str:
    """Build a regex for an object with a list of entries. Arrow checks commas and duplicate keys."""
    list_pattern = rf"\[{_WHITESPACE_PATTERN}(?:{entry_pattern}{_WHITESPACE_PATTERN},?{_WHITESPACE_PATTERN})*\]"
    return rf"\A{_WHITESPACE_PATTERN}{_build_object_pattern({field_name: list_pattern})}{_WHITESPACE_PATTERN}\z"


def _build_object_pattern(
    field_patterns: Mapping[str, str], skip_others: bool = True
) -> str:
    """Build a regex for an object from `field_patterns`. `skip_others` also allows other fields."""
    patterns = dict(field_patterns)
    if skip_others:
        patterns[_build_name_exclusion_pattern(list(field_patterns))] = (
            _build_value_pattern(depth=4)
        )
    member_pattern = "|".join(
        f'"{name}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value})'
        for name, value in patterns.items()
    )
    return rf"\{{{_WHITESPACE_PATTERN}(?:(?:{member_pattern}){_WHITESPACE_PATTERN},?{_WHITESPACE_PATTERN})*\}}"


def _build_value_pattern(depth: int) -> str:
    """Build a regex for a JSON value nested up to `depth` levels."""
    if not depth:
        return _SCALAR_PATTERN
    return rf"{_SCALAR_PATTERN}|[\[{{](?:{_build_value_pattern(depth - 1)}|[,: \t\r\n])*[\]}}]"


def _build_name_exclusion_pattern(names: Sequence[str]) -> str:
    """Build a regex for any word not in `names`, prefix by prefix since Arrow has no lookahead."""
    first_chars = "".join(sorted({name[0] for name in names if name}))
    suffixes = {
        char: [name[1:] for name in names if name.startswith(char)]
        for char in first_chars
    }
    alternatives = [
        rf"[^\W{first_chars}]\w*",
        *(char + _build_name_exclusion_pattern(suffixes[char]) for char in first_chars),
    ]
    return f"(?:{'|'.join(alternatives)}){'' if '' in names else '?'}"
