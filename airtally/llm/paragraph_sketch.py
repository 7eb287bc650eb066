"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each distinct paragraph (non-blank line) is hashed to 64 bits and inserted into one cell in each of
three rows. A cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting two
sketches cancels the shared paragraphs, however many there are. A pure cell holds exactly one digest, which
can be recovered, and removing that digest from its other cells yields more pure cells. If this peeling
stalls, the difference exceeds the sketch's capacity, and both sketches are rebuilt at four times the width.

Only non-empty cells are stored. Everything is a row-level SQL expression, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airtally.llm.expressions import bind, non_blank_lines, index_range, clean_text

SKETCH_ROWS = 3
# Cells per sketch row. The first width is used for fingerprints, the rest for retries.
SKETCH_WIDTHS = tuple(16 * 4**retry for retry in range(16))
# Each pass peels all pure cells at once. A sketch that needs more passes is overloaded and gets widened.
_PEELING_PASSES = 16
_SIGNED_DIGESTS = "array<struct<digest: long, sign: int>>"


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _signed_digest(digest: Column, sign: Column) -> Column:
    return struct(digest.alias("digest"), sign.alias("sign"))


def _digest_cells(digest: Column, count: Column, width: Column) -> Column:
    def cell_index(row: int) -> Column:
        return row * width + pmod(xxhash64(digest, width + row), width)

    return array(
        *(
            _make_cell(cell_index(row), count, digest, F.hash(digest))
            for row in range(SKETCH_ROWS)
        )
    )


def _merge_cells(cells: Column) -> Column:
    """Merge ``cells`` that share an index and drop those that cancel out."""

    def add_cell(acc: Column, cell: Column) -> Column:
        digests, checksums = (
            acc[name].bitwiseXOR(cell[name]) for name in ("digests", "checksums")
        )
        return _make_cell(
            acc["place"], acc["count"] + cell["count"], digests, checksums
        )

    def merge_runs(sorted_cells: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_cells, i)["place"].eqNullSafe(
                get(sorted_cells, i - 1)["place"]
            )

        def sum_run(start: Column, stop: Column) -> Column:
            indices = index_range(start + 1, stop)
            return aggregate(
                indices,
                sorted_cells[start],
                lambda acc, i: add_cell(acc, sorted_cells[i]),
            )

        return bind(
            F.filter(sequence(lit(0), size(sorted_cells)), is_boundary),
            lambda bounds: transform(
                index_range(1, size(bounds)),
                lambda i: sum_run(bounds[i - 1], bounds[i]),
            ),
        )

    merged = bind(sort_array(cells), merge_runs)
    return F.filter(
        merged,
        lambda c: (c["digests"] != 0) | (c["count"] != 0) | (c["checksums"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _merge_cells(
        flatten(transform(digests, lambda digest: _digest_cells(digest, lit(1), width)))
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = transform(
        new, lambda c: _make_cell(c["place"], -c["count"], c["digests"], c["checksums"])
    )
    return _merge_cells(concat(old, negated))


def _peel(sketch: Column, width: Column) -> Column:
    """Decode ``sketch`` into its signed digests, or return null if peeling stalls."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            F.hash(cell["digests"]) == cell["checksums"]
        )

    def make_state(cells: Column, recovered: Column) -> Column:
        pure_digests = transform(
            F.filter(cells, is_pure), lambda c: _signed_digest(c["digests"], c["count"])
        )
        return struct(
            cells.alias("left"),
            array_distinct(pure_digests).alias("exposed"),
            recovered.alias("recovered"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        negated = transform(
            state["exposed"], lambda x: _digest_cells(x["digest"], -x["sign"], width)
        )
        remaining = _merge_cells(concat(state["left"], flatten(negated)))
        next_state = bind(
            remaining,
            lambda cells: make_state(
                cells, concat(state["recovered"], state["exposed"])
            ),
        )
        return when(size(state["exposed"]) == 0, state).otherwise(next_state)

    initial = bind(
        sketch, lambda cells: make_state(cells, array().cast(_SIGNED_DIGESTS))
    )
    passes = sequence(lit(1), lit(_PEELING_PASSES))
    return aggregate(
        passes,
        initial,
        peel_once,
        lambda acc: when(size(acc["left"]) == 0, acc["recovered"]),
    )


def _sketch_text(text: Column | str) -> Column:
    """Return a text's distinct paragraph ``digests`` and its sketch (``table``) at the fingerprint width."""
    digests = array_distinct(
        transform(non_blank_lines(clean_text(text)), lambda line: xxhash64(line))
    )
    width = lit(SKETCH_WIDTHS[0]).cast("long")
    return bind(
        digests,
        lambda x: struct(x.alias("digests"), _build_sketch(x, width).alias("table")),
    )


def _reconcile(old: Column, new: Column) -> Column:
    """Return the signed digests ``recovered`` from two versions and the ``width`` that decoded them."""

    def make_result(recovered: Column, width: Column) -> Column:
        return struct(recovered.alias("recovered"), width.alias("width"))

    def try_decode(previous: Column, width: Column) -> Column:
        sketches = (
            when(width == SKETCH_WIDTHS[0], version["table"]).otherwise(
                _build_sketch(version["digests"], width)
            )
            for version in (old, new)
        )
        # Each cell yields at most one digest, so skip widths that are certain to be too small.
        may_fit = (
            F.abs(size(old["digests"]) - size(new["digests"])) <= SKETCH_ROWS * width
        )
        result = make_result(_peel(_subtract_sketches(*sketches), width), width)
        return when(previous["recovered"].isNull() & may_fit, result).otherwise(
            previous
        )

    initial = make_result(lit(None).cast(_SIGNED_DIGESTS), lit(0).cast("long"))
    return aggregate(lit(list(SKETCH_WIDTHS)), initial, try_decode)


def _diff_columns(recovered: Column) -> list[Column]:
    def digests_with_sign(sign: int) -> Column:
        return sort_array(F.filter(recovered, lambda x: x["sign"] == sign)["digest"])

    return [digests_with_sign(1).alias("removed"), digests_with_sign(-1).alias("added")]


def _serialize_sketch(sketch: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        fields = (
            cell[name].cast("string")
            for name in ("place", "count", "digests", "checksums")
        )
        return concat_ws(":", *fields)

    return concat(
        lit("["), array_join(transform(sketch, serialize_cell), ","), lit("]")
    )


def _parse_sketch(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(
                fields[i].cast(dtype)
                for i, dtype in enumerate(("long", "int", "long", "int"))
            )
        )

    cells = regexp_extract_all(fingerprint, lit("[-0-9:]+"), 0)
    return transform(cells, lambda cell: bind(split(cell, ":"), parse_cell))


def fingerprint(text: Column | str) -> Column:
    """Serialize the text's sketch (at most 48 cells). Equal sets of paragraphs produce equal strings."""
    return _serialize_sketch(_sketch_text(text)["table"])


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Return the digests ``removed`` and ``added`` between two stored fingerprints, without their texts.

    The result is null if the difference is too large to decode, which becomes likely at about 30 paragraphs.
    """
    recovered = _peel(
        _subtract_sketches(_parse_sketch(old), _parse_sketch(new)),
        lit(SKETCH_WIDTHS[0]).cast("long"),
    )
    return bind(recovered, lambda x: when(x.isNotNull(), struct(*_diff_columns(x))))


def _summarize_diff(old: Column, new: Column) -> Column:
    def build_summary(result: Column) -> Column:
        n_total = size(old["digests"]) + size(new["digests"])
        n_changed = size(result["recovered"])
        similarity = when(n_total == 0, 1.0).otherwise(
            (n_total - n_changed) / (n_total + n_changed)
        )
        return struct(
            _serialize_sketch(new["table"]).alias("fingerprint"),
            *_diff_columns(result["recovered"]),
            similarity.alias("likeness"),
            (SKETCH_ROWS * result["width"]).alias("n_cells"),
        )

    return bind(_reconcile(old, new), build_summary)


def compare_versions(df: DataFrame, original: str, *revisions: str) -> DataFrame:
    """Replace the named text columns of ``df`` with fingerprints and diffs. Other columns are unchanged.

    ``original`` becomes its fingerprint. Each of the ``revisions`` becomes a struct: its ``fingerprint``,
    the XXH64 digests of the paragraphs ``removed`` and ``added`` since the original, the Jaccard similarity
    of the two paragraph sets (``likeness``), and the sketch size needed to decode the diff (``n_cells``).

    Paragraphs are deduplicated and their order is ignored. Null and blank texts have no paragraphs,
    and two such texts have a similarity of 1. Each row is compared independently.
    """

    def diff_revisions(old: Column) -> Column:
        diffs = (
            bind(_sketch_text(name), lambda new: _summarize_diff(old, new)).alias(name)
            for name in revisions
        )
        return struct(_serialize_sketch(old["table"]).alias(original), *diffs)

    combined = df.select(
        struct("*").alias("row"),
        bind(_sketch_text(original), diff_revisions).alias("sketched"),
    )
    sources = {
        name: "sketched" if name in (original, *revisions) else "row"
        for name in df.columns
    }
    return combined.select(
        *(col(source)[name].alias(name) for name, source in sources.items())
    )
