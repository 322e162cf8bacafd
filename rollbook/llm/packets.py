"""Batch very small records into one typed Spark row per destination (a *packet*) instead of one row per record."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_type


def packet_ddl(schema: pa.Schema) -> str:
    """Return the DDL schema for packets: the destination and a struct with one array per field of ``schema``."""
    array_fields = ", ".join(
        f"{field.name}: array<{from_arrow_type(field.type).simpleString()}>"
        for field in schema
    )
    return f"route long, packet struct<{array_fields}>"


def to_packets(records: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Group ``records`` by the ``to`` column into one row per destination, collecting each ``schema`` field into an array."""
    destinations = records["to"].to_numpy()
    routes, counts = np.unique(destinations, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    sorted_records = (
        records.select(schema.names)
        .cast(schema)
        .take(np.argsort(destinations, kind="stable"))
    )
    arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in sorted_records.columns
    ]
    return pa.record_batch(
        {"route": routes, "packet": pa.StructArray.from_arrays(arrays, schema.names)}
    )


def unpack(rows: pa.RecordBatch | pa.Table) -> pa.Table:
    """Flatten packets back into a table with one row per record."""
    packets = rows["packet"]
    return pa.table(
        [pc.list_flatten(arrays) for arrays in packets.flatten()], packets.type.names
    )
