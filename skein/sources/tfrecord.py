"""Gzip record files of serialized examples, as a Spark data source (``format("tfrecord")``).

Each record is framed as: payload length (8 bytes, little-endian), the masked CRC-32C of
those 8 bytes, the payload, and the masked CRC-32C of the payload.  The payload is a
serialized example: a map from feature name to a list of int64, float32 or bytes values.

Writing runs in every task on Arrow batches: each task writes one gzip shard into a staging
folder, and only the job commit moves the shards into place (``part-*.tfrecord.gz``) and
writes ``_SUCCESS``, so readers never see shards of a failed or running job.  Feature names
are written in sorted order, so equal rows give equal bytes.  NULL is written as the
feature with an empty list.  Reading makes one input partition per file matching a glob and
yields Arrow batches typed by the given schema; a checksum mismatch is an error.
"""

from __future__ import annotations

import fnmatch
import json
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from skein.operators.schema import SchemaViolation
from skein.sources.example_batches import decode_batch

FORMAT = "tfrecord"
CHECK_COLUMNS = {"faults": T.StructField("faults", T.ArrayType(T.StringType())), "record": T.StructField("record", T.BinaryType())}
SUFFIX = ".tfrecord.gz"
_MASK64 = (1 << 64) - 1


# ---------------------------------------------------------------- checksums


def _crc_table(polynomial: int = 0x82F63B78) -> list[int]:
    """Lookup table of the reflected CRC-32C (Castagnoli) polynomial."""
    table = []
    for byte in range(256):
        crc = byte
        for _ in range(8):
            crc = (crc >> 1) ^ polynomial if crc & 1 else crc >> 1
        table.append(crc)
    return table


_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data`` (the check value of b'123456789' is 0xE3069283)."""
    crc = 0xFFFFFFFF
    table = _TABLE
    for byte in data:
        crc = table[(crc ^ byte) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    """The record format's masked checksum: rotate right by 15 and add a constant."""
    crc = crc32c(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def crc32c_many(items: Sequence[bytes]):
    """CRC-32C of many byte strings at once: one NumPy step per four byte positions.

    Zeros in front do not change a checksum that starts from zero, so all strings can end at the same
    position.  Starting from all ones is the same as inverting the first four bytes.
    """
    count = len(items)
    if count == 0:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.fromiter((len(x) for x in items), dtype=np.int64, count=count)
    width = -(-max(int(lengths.max()), 4) // 4) * 4
    grid = np.frombuffer(bytearray().join(x.rjust(width, b"\0") for x in items), dtype=np.uint8).reshape(count, width)
    long = np.flatnonzero(lengths >= 4)
    grid[long[:, None], (width - lengths[long])[:, None] + np.arange(4)] ^= 0xFF
    first, last = _pair_tables()
    crc = np.zeros(count, dtype=np.uint32)
    for word in np.ascontiguousarray(grid.view("<u4").T):
        crc ^= word
        crc = first[crc & 0xFFFF] ^ last[crc >> 16]
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths < 4).tolist():
        crc[i] = crc32c(items[i])
    return crc


_PAIR_TABLES: list = []


def _pair_tables():
    """What the first and the last two of four bytes add to a checksum."""
    if not _PAIR_TABLES:
        table = np.array(_TABLE, dtype=np.uint32)
        states = [np.arange(1 << 16, dtype=np.uint32)]
        for _ in range(4):
            states.append(table[states[-1] & 0xFF] ^ (states[-1] >> 8))
        _PAIR_TABLES.extend([states[4], states[2]])
    return _PAIR_TABLES


def masked_many(items: Sequence[bytes]):
    """Masked checksums of many byte strings (see ``masked_crc``)."""
    crc = crc32c_many(items).astype(np.uint64)
    rotated = ((crc >> np.uint64(15)) | (crc << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(0xA282EAD8)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def frame_many(payloads: Sequence[bytes]) -> bytes:
    """Framed records of many payloads, checksums computed together."""
    heads = np.zeros(len(payloads), dtype=[("length", "<u8"), ("crc", "<u4")])
    heads["length"] = [len(p) for p in payloads]
    heads["crc"] = masked_many([struct.pack("<Q", len(p)) for p in payloads])
    head, foot = heads.tobytes(), masked_many(payloads).astype("<u4").tobytes()
    parts = []
    for i, payload in enumerate(payloads):
        parts += (head[12 * i:12 * i + 12], payload, foot[4 * i:4 * i + 4])
    return b"".join(parts)


def read_frames_checked(stream, batch: int = 4096) -> Iterator[list[bytes]]:
    """Lists of payloads from a (decompressed) stream; checksums verified per list."""
    pending: list[tuple[bytes, int, bytes, int]] = []
    while True:
        header = stream.read(12)
        if header:
            if len(header) < 12:
                raise ValueError("truncated record header")
            (length,) = struct.unpack("<Q", header[:8])
            payload = stream.read(length)
            footer = stream.read(4)
            if len(payload) < length or len(footer) < 4:
                raise ValueError("truncated record")
            pending.append((header[:8], struct.unpack("<I", header[8:])[0], payload, struct.unpack("<I", footer)[0]))
        if pending and (len(pending) >= batch or not header):
            length_ok = masked_many([p[0] for p in pending]).tolist() == [p[1] for p in pending]
            if not length_ok:
                raise ValueError("corrupt record: length checksum mismatch")
            if masked_many([p[2] for p in pending]).tolist() != [p[3] for p in pending]:
                raise ValueError("corrupt record: payload checksum mismatch")
            yield [p[2] for p in pending]
            pending = []
        if not header:
            return


def frame(payload: bytes) -> bytes:
    """One framed record."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


# ---------------------------------------------------------------- example encoding


def _varint(value: int) -> bytes:
    out = bytearray()
    value &= _MASK64
    while True:
        low = value & 0x7F
        value >>= 7
        if value:
            out.append(low | 0x80)
        else:
            out.append(low)
            return bytes(out)


def _varints(values: np.ndarray) -> list[bytes]:
    """``_varint`` of every 64-bit integer of an array."""
    digits = (values.astype(np.int64).view(np.uint64)[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)).astype(np.uint8) & 0x7F
    sizes = np.maximum(10 - (digits[:, ::-1] != 0).argmax(axis=1), 1)
    sizes[~digits.any(axis=1)] = 1
    digits[np.arange(10) < sizes[:, None] - 1] |= 0x80
    data = digits.tobytes()
    return [data[10 * i:10 * i + size] for i, size in enumerate(sizes.tolist())]


def _field(number: int, payload: bytes) -> bytes:
    """A length-delimited protobuf field."""
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


KIND_BYTES, KIND_FLOAT, KIND_INT = 1, 2, 3


def encode_feature(kind: int, values: Sequence) -> bytes:
    """A feature message holding one list (an empty list for a missing value)."""
    if kind == KIND_INT:
        inner = b"".join(_varint(int(v)) for v in values)
        listed = _field(1, inner) if values else b""
    elif kind == KIND_FLOAT:
        listed = _field(1, struct.pack(f"<{len(values)}f", *values)) if values else b""
    else:
        listed = b"".join(_field(1, v) for v in values)
    return _field(kind, listed)


def encode_example(features: dict[str, tuple[int, Sequence]]) -> bytes:
    """Serialize ``{name: (kind, values)}``, features in sorted name order."""
    entries = b"".join(
        _field(1, _field(1, name.encode("utf-8")) + _field(2, encode_feature(kind, values)))
        for name, (kind, values) in sorted(features.items()))
    return _field(1, entries)


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        byte = data[pos]
        pos += 1
        result |= (byte & 0x7F) << shift
        if not byte & 0x80:
            return result, pos
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int, object]]:
    """(number, wire type, value) of each field of a protobuf message."""
    pos, end = 0, len(data)
    while pos < end:
        key, pos = _read_varint(data, pos)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _read_varint(data, pos)
        elif wire == 2:
            length, pos = _read_varint(data, pos)
            value = data[pos:pos + length]
            pos += length
        elif wire == 5:
            value = data[pos:pos + 4]
            pos += 4
        elif wire == 1:
            value = data[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield number, wire, value


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def decode_feature(data: bytes) -> tuple[int, list]:
    """(kind, values) of a feature message."""
    for kind, _wire, listed in _fields(data):
        values: list = []
        for _n, wire, item in _fields(listed):
            if kind == KIND_BYTES:
                values.append(bytes(item))
            elif kind == KIND_FLOAT:
                raw = item if wire == 5 else item
                values.extend(struct.unpack(f"<{len(raw) // 4}f", raw))
            elif wire == 0:
                values.append(_signed(item))
            else:
                pos = 0
                while pos < len(item):
                    v, pos = _read_varint(item, pos)
                    values.append(_signed(v))
        return kind, values
    return 0, []


def decode_example(data: bytes) -> dict[str, tuple[int, list]]:
    """``{name: (kind, values)}`` of a serialized example."""
    features: dict[str, tuple[int, list]] = {}
    for _n, _w, entries in _fields(data):
        for _n2, _w2, entry in _fields(entries):
            name, feature = None, b""
            for number, _w3, value in _fields(entry):
                if number == 1:
                    name = bytes(value).decode("utf-8")
                elif number == 2:
                    feature = value
            if name is not None:
                features[name] = decode_feature(bytes(feature))
    return features


def _kind_of(data_type: T.DataType) -> int:
    base = data_type.elementType if isinstance(data_type, T.ArrayType) else data_type
    if isinstance(base, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return KIND_INT
    if isinstance(base, (T.FloatType, T.DoubleType)):
        return KIND_FLOAT
    if isinstance(base, (T.StringType, T.BinaryType)):
        return KIND_BYTES
    raise TypeError(f"no example type for {data_type.simpleString()}")


def _values(value, data_type: T.DataType) -> list:
    if value is None:
        return []
    items = list(value) if isinstance(data_type, T.ArrayType) else [value]
    base = data_type.elementType if isinstance(data_type, T.ArrayType) else data_type
    if isinstance(base, T.StringType):
        return [v.encode("utf-8") for v in items if v is not None]
    return [v for v in items if v is not None]


def encode_row(row: dict, schema: T.StructType) -> bytes:
    """Serialize one row under a schema."""
    return encode_example({f.name: (_kind_of(f.dataType), _values(row.get(f.name), f.dataType))
                           for f in schema.fields})


def _column_entries(name: str, data_type: T.DataType, column: pa.Array) -> list[bytes]:
    """The encoded map entry of one feature for every row of a column.

    Scalar columns use precomputed prefixes (the message lengths are fixed or depend only on
    a varint's length); lists take the general path.
    """
    key_part = _field(1, name.encode("utf-8"))
    kind = _kind_of(data_type)
    values = column.to_pylist()
    empty = _field(1, key_part + _field(2, _field(kind, b"")))
    if isinstance(data_type, T.ArrayType):
        return [_field(1, key_part + _field(2, encode_feature(kind, _values(v, data_type)))) for v in values]
    if kind == KIND_FLOAT:
        raw = np.asarray([0.0 if v is None else v for v in values], dtype=np.float32).tobytes()
        prefix = _field(1, key_part + _field(2, _field(2, _field(1, b"0000"))))[:-4]
        return [empty if v is None else prefix + raw[4 * i:4 * i + 4] for i, v in enumerate(values)]
    if kind == KIND_INT:
        encoded = _varints(column.fill_null(0).to_numpy(zero_copy_only=False))
        prefixes = [_field(1, key_part + _field(2, _field(3, _field(1, b"0" * n))))[:-n or None] for n in range(11)]
        return [empty if v is None else prefixes[len(e)] + e for v, e in zip(values, encoded)]
    prefixes = {0: _field(1, key_part + _field(2, _field(1, _field(1, b""))))}
    out = []
    for v in values:
        if v is None:
            out.append(empty)
            continue
        data = v.encode("utf-8") if isinstance(v, str) else bytes(v)
        size = len(data)
        if size not in prefixes:
            prefixes[size] = _field(1, key_part + _field(2, _field(1, _field(1, data))))[:-size]
        out.append(prefixes[size] + data)
    return out


def encode_batch(batch: pa.RecordBatch, schema: T.StructType) -> list[bytes]:
    """Serialized examples of every row of an Arrow batch (features in sorted name order)."""
    fields = sorted(schema.fields, key=lambda f: f.name)
    columns = [_column_entries(f.name, f.dataType, batch.column(f.name)) for f in fields]
    payloads = []
    for entries in zip(*columns):
        body = b"".join(entries)
        payloads.append(_field(1, body))
    return payloads


# ---------------------------------------------------------------- file system helpers


def _filesystem(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        path = "file://" + path
    return pafs.FileSystem.from_uri(path)


def list_matching(pattern: str) -> list[str]:
    """Files matching a glob (``*``, ``?``, ``[...]``), sorted; a folder means all its shards."""
    from pyarrow import fs as pafs

    filesystem, local = _filesystem(pattern)
    prefix = pattern[: len(pattern) - len(local)] if pattern.endswith(local) else ""
    if not any(ch in local for ch in "*?["):
        info = filesystem.get_file_info(local)
        if info.type == pafs.FileType.Directory:
            local = local.rstrip("/") + "/*" + SUFFIX
        else:
            return [pattern]
    base = local
    while any(ch in base for ch in "*?["):
        base = base.rsplit("/", 1)[0]
    selector = pafs.FileSelector(base, recursive=True, allow_not_found=True)
    files = [info.path for info in filesystem.get_file_info(selector)
             if info.type == pafs.FileType.File and fnmatch.fnmatch(info.path, local)
             and "/_" not in info.path[len(base):] and "/." not in info.path[len(base):]]
    return [prefix + f for f in sorted(files)]


# ---------------------------------------------------------------- data source


@dataclass
class _Shard(InputPartition):
    path: str


@dataclass
class _Staged(WriterCommitMessage):
    staged: str
    final: str
    records: int


class _Reader(DataSourceReader):
    def __init__(self, pattern: str, schema: T.StructType, batch_rows: int, lengths: dict[str, int], checked: bool):
        self.pattern = pattern
        self.schema = schema
        self.batch_rows = batch_rows
        self.lengths = lengths
        self.checked = checked

    def partitions(self):
        return [_Shard(p) for p in list_matching(self.pattern)]

    def read(self, partition: _Shard):
        filesystem, local = _filesystem(partition.path)
        features = T.StructType([f for f in self.schema.fields if not (self.checked and f.name in CHECK_COLUMNS)])
        types = {f.name: _arrow_type(f.dataType) for f in features.fields}
        kinds = {f.name: _kind_of(f.dataType) for f in features.fields}
        with filesystem.open_input_stream(local, compression="gzip") as stream:
            for payloads in read_frames_checked(stream, self.batch_rows):
                columns, faults = decode_batch(payloads, features, types, kinds, self.lengths)
                wrong = np.column_stack([faults[name] for name in sorted(faults)]) if faults else np.zeros((len(payloads), 0), bool)
                if self.checked:
                    names = pa.array(sorted(faults), pa.string()).take(pa.array(np.nonzero(wrong)[1]))
                    at = np.append(0, np.cumsum(wrong.sum(axis=1))).astype(np.int32)
                    columns["faults"] = pa.ListArray.from_arrays(pa.array(at), names)
                    columns["record"] = pa.array(payloads, pa.binary(), mask=~wrong.any(axis=1))
                elif wrong.any():
                    name = sorted(faults)[int(np.flatnonzero(wrong.any(axis=0))[0])]
                    raise ValueError(f"{partition.path}: feature {name} has another type or number of values than the schema")
                yield pa.RecordBatch.from_arrays([columns[f.name] for f in self.schema.fields], self.schema.names)


def _arrow_type(data_type: T.DataType) -> pa.DataType:
    if isinstance(data_type, T.ArrayType):
        return pa.list_(_arrow_type(data_type.elementType))
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.FloatType: pa.float32(),
        T.DoubleType: pa.float64(), T.StringType: pa.string(), T.BinaryType: pa.binary(),
        T.ShortType: pa.int16(), T.ByteType: pa.int8(),
    }[type(data_type)]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema
        self.job = uuid.uuid4().hex[:12]
        self.staging = f"{self.path}/_staging-{self.job}"
        for field in schema.fields:
            _kind_of(field.dataType)

    def write(self, iterator) -> _Staged:
        from pyspark import TaskContext

        context = TaskContext.get()
        partition = context.partitionId() if context else 0
        name = f"part-{partition:05d}-{self.job}{SUFFIX}"
        staged = f"{self.staging}/attempt-{context.attemptNumber() if context else 0}-{name}"
        filesystem, local = _filesystem(staged)
        filesystem.create_dir(local.rsplit("/", 1)[0], recursive=True)
        records = 0
        with filesystem.open_output_stream(local, compression="gzip") as out:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                out.write(frame_many(encode_batch(batch, self.schema)))
                records += batch.num_rows
        return _Staged(staged=staged, final=f"{self.path}/{name}", records=records)

    def commit(self, messages) -> None:
        filesystem, _ = _filesystem(self.path)
        for message in messages:
            if message is None:
                continue
            _, source = _filesystem(message.staged)
            _, target = _filesystem(message.final)
            filesystem.move(source, target)
        _, staging = _filesystem(self.staging)
        filesystem.delete_dir(staging)
        _, marker = _filesystem(f"{self.path}/_SUCCESS")
        with filesystem.open_output_stream(marker):
            pass

    def abort(self, messages) -> None:
        filesystem, staging = _filesystem(self.staging)
        from pyarrow import fs as pafs

        if filesystem.get_file_info(staging).type == pafs.FileType.Directory:
            filesystem.delete_dir(staging)


class TFRecordDataSource(DataSource):
    """``spark.read.format("tfrecord").schema(s).load(glob)``; ``df.write.format("tfrecord").save(folder)``.

    Options for reading: ``batchRows`` (rows per Arrow batch, default 4096), ``lengths`` (a JSON object
    with the exact number of values of features that have one) and ``checked`` (see
    ``read_checked_records``).
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("reading example records needs a schema: spark.read.format('tfrecord').schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema, int(self.options.get("batchRows", 4096)),
                       json.loads(self.options.get("lengths", "{}")), self.options.get("checked", "false") == "true")

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("example records are never replaced: write to a new folder with mode('append')")
        return _Writer(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Register the data source (and ship this package to the Python workers)."""
    from skein.session import ship_package

    ship_package(spark)
    spark.dataSource.register(TFRecordDataSource)


def write_records(df: DataFrame, folder: str) -> None:
    """Write ``df`` as gzip example shards into ``folder`` (published on commit)."""
    register(df.sparkSession)
    df.write.format(FORMAT).mode("append").save(folder)


def read_records(spark: SparkSession, pattern: str, schema: T.StructType | str, lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Read every record of the files matching ``pattern`` under ``schema``.

    ``lengths`` fixes how many values a feature must hold.  A feature with another number, several
    values under a single-valued type, or values of another type is an error.
    """
    register(spark)
    return spark.read.format(FORMAT).schema(schema).option("lengths", json.dumps(dict(lengths or {}))).load(pattern)


def read_checked_records(spark: SparkSession, pattern: str, schema: T.StructType | str, lengths: Mapping[str, int]) -> DataFrame:
    """As ``read_records``, but records that break the schema are kept and marked.

    Adds ``faults`` (names of the features at fault in alphabetical order, which are NULL; empty if
    none) and ``record`` (the serialized record if it has faults, else NULL).
    """
    register(spark)
    columns = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    marked = T.StructType([*columns.fields, *CHECK_COLUMNS.values()])
    return (spark.read.format(FORMAT).schema(marked).option("lengths", json.dumps(dict(lengths))).option("checked", "true")
            .load(pattern))


def import_records(spark: SparkSession, pattern: str, schema: T.StructType | str, lengths: Mapping[str, int], quarantine: str,
                   fail: bool = False) -> DataFrame:
    """Read records, setting those that break the schema aside with their faults.

    Faulty records are written to the new folder ``quarantine`` as ``faults`` and ``record``.  No record
    is missing from the result.  With ``fail``, any faulty record raises ``SchemaViolation`` after that.
    """
    rows = read_checked_records(spark, pattern, schema, lengths)
    rows.where(F.size("faults") > 0).select("faults", "record").write.parquet(quarantine)
    if fail:
        broken = spark.read.parquet(quarantine).select(F.explode("faults").alias("feature")).groupBy("feature").count().collect()
        if broken:
            counts = ", ".join(f"{r['feature']}: {r['count']}" for r in sorted(broken))
            raise SchemaViolation(f"records break the feature schema ({counts}); they are in {quarantine}")
    return rows.drop("record")
