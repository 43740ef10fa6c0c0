"""Document fingerprints for detecting paragraph-level changes between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Each
paragraph digest is inserted into three cells, which store a count, the XOR of their digests and the
XOR of the digests' checksums. Subtracting two tables cancels the common paragraphs. The difference
is decoded by peeling: a pure cell (one with a single digest) yields its digest, and removing that
digest from its other cells may make them pure. If peeling stalls, it is retried with larger tables.

All operations are per-row column expressions, so there is no shuffle. Tables are stored as sparse
arrays of non-empty cells, so cost scales with the text rather than the nominal table size.

A paragraph is a line with surrounding whitespace trimmed. Paragraph order and duplicates are
ignored, and null or blank text has no paragraphs. Texts are not truncated, and rows are processed
independently, regardless of id. An empty DataFrame yields no rows. Output columns overwrite
existing columns of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.llm.arrays import let, power_of_two
from marketloom.llm.tables import text_or_empty

HASHES = 3
CELLS_PER_HASH = 16

_WHITE_SPACE = " \t\v\f\r"
_MAX_RETRIES = 15
_MAX_PEELING_ROUNDS = 48
_CELL_FIELDS = ("cell", "count", "digests", "checksums")


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.split(text_or_empty(text), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda x: F.btrim(x, F.lit(_WHITE_SPACE))), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def build_sketch(text: ColumnOrName) -> Column:
    """Build a struct of the text's IBLT ``cells`` and the ``digests`` needed for larger tables."""

    def build(digests: Column) -> Column:
        table = _sum_by_cell(_cell_updates(digests, 1, F.lit(CELLS_PER_HASH)))
        return F.struct(digests.alias("digests"), table.alias("cells"))

    return let(build, paragraph_digests(text))


def fingerprint(sketch_col: ColumnOrName) -> Column:
    """Serialise a sketch to a bounded-length string: the paragraph count, then the cells in hex."""

    def serialise(sketch: Column) -> Column:
        cells = F.transform(
            sketch["cells"],
            lambda cell: F.concat_ws(":", *[F.hex(cell[f]) for f in _CELL_FIELDS]),
        )
        return F.concat_ws(",", F.size(sketch["digests"]), cells)

    return let(serialise, as_column(sketch_col))


def difference(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two sketches, returning ``removed`` and ``added`` digests, ``likeness`` and ``cells``.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    ``cells`` is the size of the table that was successfully decoded. Each retry quadruples it.
    """

    def compare(old_sketch: Column, new_sketch: Column) -> Column:
        def try_decode(state: Column, retries: Column) -> Column:
            width = CELLS_PER_HASH * power_of_two(2 * retries)
            resized_entries = F.concat(
                _cell_updates(old_sketch["digests"], 1, width),
                _cell_updates(new_sketch["digests"], -1, width),
            )
            initial_entries = _subtract_tables(old_sketch["cells"], new_sketch["cells"])
            table = _sum_by_cell(
                F.when(retries == 0, initial_entries).otherwise(resized_entries)
            )
            return F.when(F.size(state["cells"]) == 0, state).otherwise(
                _peel(table, width)
            )

        def finish(state: Column) -> Column:
            summary = _summarise_difference(state, F.size(old_sketch["digests"]))
            return F.coalesce(
                summary, F.raise_error("No table was large enough to peel")
            )

        initial_state = _initial_peeling_state(
            F.when(F.lit(False), old_sketch["cells"]), F.lit(0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_RETRIES)), initial_state, try_decode, finish
        )

    return let(compare, as_column(old), as_column(new))


def fingerprint_difference(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compute ``difference`` from two fingerprints alone; null if it is too large to decode."""

    def parse_cells(serialised: ColumnOrName) -> Column:
        hex_cells = F.filter(F.split(serialised, ","), lambda _, i: i > 0)
        cell_values = F.transform(
            hex_cells,
            lambda cell: F.transform(F.split(cell, ":"), lambda x: F.conv(x, 16, -10)),
        )
        return F.transform(
            cell_values, lambda x: _make_cell(*[x[i] for i in range(len(_CELL_FIELDS))])
        )

    peeled = _peel(
        _sum_by_cell(_subtract_tables(parse_cells(old), parse_cells(new))),
        F.lit(CELLS_PER_HASH),
    )
    return let(
        _summarise_difference, peeled, F.substring_index(old, ",", 1).cast("int")
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``."""
    return documents.withColumn("fingerprint", fingerprint(build_sketch("text")))


def compare_versions(
    versions: DataFrame, old_col: str = "old_text", new_col: str = "text"
) -> DataFrame:
    """Add a ``changes`` column with the ``difference`` between two text columns."""
    return versions.withColumn(
        "changes", difference(build_sketch(old_col), build_sketch(new_col))
    )


def _make_cell(*values: Column) -> Column:
    return F.struct(
        *[v.cast("long").alias(f) for v, f in zip(values, _CELL_FIELDS, strict=True)]
    )


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """Build the updates that insert or delete digests in a table with ``width`` cells per hash."""

    def build_entries(digest: Column) -> Column:
        def build_entry(hash_index: Column) -> Column:
            cell_index = hash_index * width + F.pmod(
                F.xxhash64(digest, hash_index), width
            )
            return _make_cell(cell_index, F.lit(count), digest, F.xxhash64(digest))

        return F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)), build_entry)

    return F.flatten(F.transform(digests, build_entries))


def _subtract_tables(table: Column, other: Column) -> Column:
    negated = F.transform(other, lambda cell: cell.withField("count", -cell["count"]))
    return F.concat(table, negated)


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells whose entries cancel out."""

    def merge(acc: Column, entry: Column) -> Column:
        xor_sums = [
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checksums")
        ]
        return _make_cell(entry["cell"], acc["count"] + entry["count"], *xor_sums)

    def sum_sorted_entries(sorted_entries: Column) -> Column:
        def sum_group(first: Column, last: Column) -> Column:
            empty_cell = _make_cell(*[F.lit(0)] * len(_CELL_FIELDS))
            return F.aggregate(
                F.sequence(first, last),
                empty_cell,
                lambda acc, i: merge(acc, sorted_entries[i]),
            )

        def sum_groups(group_ends: Column) -> Column:
            return F.transform(
                group_ends,
                lambda end, i: sum_group(
                    F.coalesce(F.get(group_ends, i - 1) + 1, F.lit(0)), end
                ),
            )

        def mark_group_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, i + 1)["cell"]), i
            )

        return let(
            sum_groups,
            F.filter(
                F.transform(sorted_entries, mark_group_end), lambda i: i.isNotNull()
            ),
        )

    cells = let(sum_sorted_entries, F.sort_array(entries))
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["checksums"] != 0))


def _peeling_state(
    cells: Column, width: Column, removed: Column, added: Column
) -> Column:
    """Build a struct of the difference table's remaining cells and the digests decoded so far."""
    fields = {
        "cells": cells,
        "width": width.cast("long"),
        "removed": removed,
        "added": added,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _initial_peeling_state(cells: Column, width: Column) -> Column:
    empty_array = F.array().cast("array<long>")
    return _peeling_state(cells, width, empty_array, empty_array)


def _peel(table: Column, width: Column) -> Column:
    def peel_round(state: Column, _: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            pure_cells = F.filter(
                state["cells"],
                lambda x: (x["count"] == count)
                & (F.xxhash64(x["digests"]) == x["checksums"]),
            )
            return F.array_distinct(pure_cells["digests"])

        def peel_digests(removed: Column, added: Column) -> Column:
            inverse_updates = _cell_updates(removed, -1, width), _cell_updates(
                added, 1, width
            )
            decoded = F.concat(state["removed"], removed), F.concat(
                state["added"], added
            )
            peeled = _peeling_state(
                _sum_by_cell(F.concat(state["cells"], *inverse_updates)),
                width,
                *decoded
            )
            return F.when(F.size(removed) + F.size(added) > 0, peeled).otherwise(state)

        next_state = let(peel_digests, find_pure_digests(1), find_pure_digests(-1))
        return F.when(F.size(state["cells"]) > 0, next_state).otherwise(state)

    rounds = F.sequence(F.lit(1), F.lit(_MAX_PEELING_ROUNDS))
    return F.aggregate(rounds, _initial_peeling_state(table, width), peel_round)


def _summarise_difference(state: Column, old_paragraphs: Column) -> Column:
    """Return the diff summary, or null if the table was not fully decoded."""
    common_count = old_paragraphs - F.size(state["removed"])
    similarity = F.try_divide(common_count, old_paragraphs + F.size(state["added"]))
    summary = F.struct(
        F.sort_array(state["removed"]).alias("removed"),
        F.sort_array(state["added"]).alias("added"),
        F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
        (HASHES * state["width"]).alias("cells"),
    )
    return F.when(F.size(state["cells"]) == 0, summary)
