"""Making and reading MLlib vector columns inside generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline.functions.constants import array_literal
from kerbline.schemas import VECTOR


def one_hot(position: Column, width: int) -> Column:
    """A sparse vector with a 1 at ``position``; all zero at ``width``, and null for null."""
    ones = [[slot] for slot in range(width)] + [[]]
    vectors = [
        {"type": 0, "size": width, "indices": slots, "values": [1.0] * len(slots)}
        for slots in ones
    ]
    return F.get(array_literal(vectors, ArrayType(VECTOR)), position)


def width_metadata(width: int) -> dict:
    """Column metadata from which MLlib learns a vector's width without reading a row."""
    return {"ml_attr": {"num_attrs": width}}


def vector_width(vector: Column | str) -> Column:
    parts = F.unwrap_udt(vector)
    return F.coalesce(parts["size"], F.array_size(parts["values"]))


def hot_slot(vector: Column | str) -> Column:
    """The position of the 1 in a sparse one-hot vector; null for the zero vector."""
    return F.get(F.unwrap_udt(vector)["indices"], 0)


def one_hot_index(vector: Column | str) -> Column:
    """The position that ``one_hot`` made a vector from."""
    return F.coalesce(hot_slot(vector), vector_width(vector))


def nonzero_positions(vector: Column | str) -> Column:
    """The positions of an assembled vector's non-zero entries, ascending.

    The assembler stores no zeros in a sparse vector, but makes a well-filled vector dense.
    """
    parts = F.unwrap_udt(vector)
    of_dense = F.transform(
        parts["values"], lambda entry, slot: F.when(entry != 0, slot)
    )
    return F.coalesce(parts["indices"], F.array_compact(of_dense))


def nonzero_amounts(vector: Column | str) -> Column:
    """The non-zero entries of an assembled vector, in the order of their positions."""
    return F.array_remove(F.unwrap_udt(vector)["values"], 0.0)
