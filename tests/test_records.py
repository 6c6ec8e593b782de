"""Gzip example-record files: checksums, byte layout, round trips and a protobuf decode."""

from __future__ import annotations

import gzip
import math
import os
import struct

import numpy as np
import pytest

from skein.session import new_run_dir
from skein.sources import tfrecord as TF


def test_crc32c_check_value():
    assert TF.crc32c(b"123456789") == 0xE3069283
    assert TF.crc32c(b"") == 0


def test_many_checksums_and_numbers_at_once():
    items = [bytes(range(7, 7 + n)) for n in (0, 1, 3, 4, 5, 8, 39)] + [b"\0" * 6, b"123456789"]
    assert TF.crc32c_many(items).tolist() == [TF.crc32c(item) for item in items]
    assert TF.crc32c_many(items[:2]).tolist() == [TF.crc32c(item) for item in items[:2]]
    numbers = [0, 1, 127, 128, 300, -1, 2**35, 2**63 - 1, -2**63]
    assert TF._varints(np.array(numbers)) == [TF._varint(number) for number in numbers]


def test_frame_layout():
    payload = b"abc"
    framed = TF.frame(payload)
    assert framed[:8] == struct.pack("<Q", 3)
    assert struct.unpack("<I", framed[8:12])[0] == TF.masked_crc(framed[:8])
    assert framed[12:15] == payload
    assert struct.unpack("<I", framed[15:])[0] == TF.masked_crc(payload)


def test_example_bytes_by_hand():
    # Example{features{feature{key: "a", value{int64_list{value: [1]}}}}}, derived by hand:
    # Int64List 0a 01 01; Feature 1a 03 ..; entry 0a 01 61 12 05 ..; Features 0a 0a ..; Example 0a 0c ..
    encoded = TF.encode_example({"a": (TF.KIND_INT, [1])})
    assert encoded == bytes.fromhex("0a0c" "0a0a" "0a0161" "1205" "1a03" "0a0101")


def test_protobuf_runtime_reads_our_examples():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="example_check.proto", package="check", syntax="proto3")
    lists = {"BytesList": descriptor_pb2.FieldDescriptorProto.TYPE_BYTES,
             "FloatList": descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT,
             "Int64List": descriptor_pb2.FieldDescriptorProto.TYPE_INT64}
    for name, kind in lists.items():
        m = fdp.message_type.add(name=name)
        m.field.add(name="value", number=1, type=kind, label=descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED)
    feature = fdp.message_type.add(name="Feature")
    feature.oneof_decl.add(name="kind")
    for number, name in [(1, "BytesList"), (2, "FloatList"), (3, "Int64List")]:
        feature.field.add(name=name.lower().replace("list", "_list"), number=number,
                          type=descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE, type_name=f".check.{name}",
                          label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL, oneof_index=0)
    features = fdp.message_type.add(name="Features")
    entry = features.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
                    label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE,
                    type_name=".check.Feature", label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    features.field.add(name="feature", number=1, type=descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE,
                       type_name=".check.Features.FeatureEntry", label=descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED)
    example = fdp.message_type.add(name="Example")
    example.field.add(name="features", number=1, type=descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE,
                      type_name=".check.Features", label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    Example = message_factory.GetMessageClass(pool.FindMessageTypeByName("check.Example"))
    data = TF.encode_example({"n": (TF.KIND_INT, [-5, 7]), "f": (TF.KIND_FLOAT, [1.5]),
                              "s": (TF.KIND_BYTES, ["Café".encode("utf-8")]), "e": (TF.KIND_FLOAT, [])})
    parsed = Example.FromString(data)
    fmap = parsed.features.feature
    assert list(fmap["n"].int64_list.value) == [-5, 7]
    assert list(fmap["f"].float_list.value) == [1.5]
    assert list(fmap["s"].bytes_list.value) == ["Café".encode("utf-8")]
    assert fmap["e"].WhichOneof("kind") == "float_list" and len(fmap["e"].float_list.value) == 0
    assert TF.decode_example(data) == {"n": (TF.KIND_INT, [-5, 7]), "f": (TF.KIND_FLOAT, [1.5]),
                                       "s": (TF.KIND_BYTES, ["Café".encode("utf-8")]), "e": (TF.KIND_FLOAT, [])}


def test_round_trip_odd_values(spark):
    schema = "n long, f float, s string, l array<long>"
    rows = [(None, None, None, None), (-3, float("nan"), "naïve Straße", []), (2**62, 1.25, "", [1, -1]),
            (0, -0.0, "CASH ", [5])]
    df = spark.createDataFrame(rows, schema).repartition(3)
    folder = new_run_dir(spark, "records-test")
    TF.write_records(df, folder)
    shards = [f for f in os.listdir(folder) if f.endswith(TF.SUFFIX)]
    assert shards and all(f.startswith("part-") for f in shards)
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    assert not [f for f in os.listdir(folder) if f.startswith("_staging")]
    back = sorted(TF.read_records(spark, folder + "/part-*" + TF.SUFFIX, schema).collect(), key=repr)
    got = {(r["n"], r["s"]): r for r in back}
    assert got[(None, None)]["l"] == [] and got[(None, None)]["f"] is None
    assert math.isnan(got[(-3, "naïve Straße")]["f"])
    assert got[(2**62, "")]["l"] == [1, -1]
    assert got[(0, "CASH ")]["l"] == [5]


def test_same_row_same_bytes():
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.LongType())])
    assert TF.encode_row({"a": 1, "b": "x"}, schema) == TF.encode_row({"b": "x", "a": 1}, schema)


def test_corrupt_checksum_fails(spark):
    folder = new_run_dir(spark, "records-corrupt")
    os.makedirs(folder)
    framed = bytearray(TF.frame(TF.encode_example({"a": (TF.KIND_INT, [1])})))
    framed[-1] ^= 0xFF
    with gzip.open(os.path.join(folder, "part-00000" + TF.SUFFIX), "wb") as out:
        out.write(bytes(framed))
    with pytest.raises(Exception, match="checksum"):
        TF.read_records(spark, folder, "a long").collect()


def test_records_with_other_shapes_are_errors_or_set_aside(spark):
    from skein.operators.schema import SchemaViolation

    # Made-up records: 2 has two labels, 3 a short vector, 4 text as its label and no vector.
    rows = [(1, [5], None, [1.0, 2.0]), (2, [5, 6], None, [1.0, 2.0]), (3, [5], None, [1.0]), (4, None, None, None)]
    folder = new_run_dir(spark, "shapes")
    TF.write_records(spark.createDataFrame(rows, "id long, label array<long>, note string, v array<float>"), f"{folder}/a")
    TF.write_records(spark.createDataFrame([(5, "x", [1.0, 2.0])], "id long, label string, v array<float>"), f"{folder}/b")
    schema, lengths = "id long, label long, v array<float>", {"id": 1, "label": 1, "v": 2}
    found = {r.id: r for r in TF.import_records(spark, f"{folder}/*/part-*.tfrecord.gz", schema, lengths, f"{folder}/aside").collect()}
    assert {i: r.faults for i, r in found.items()} == {1: [], 2: ["label"], 3: ["v"], 4: ["label", "v"], 5: ["label"]}
    assert (found[1].label, found[1].v, found[3].label, found[3].v) == (5, [1.0, 2.0], 5, None)
    aside = spark.read.parquet(f"{folder}/aside").collect()
    assert sorted(TF.decode_example(bytes(r.record))["id"][1][0] for r in aside) == [2, 3, 4, 5]
    with pytest.raises(SchemaViolation, match="label: 3, v: 2"):
        TF.import_records(spark, f"{folder}/*/part-*.tfrecord.gz", schema, lengths, f"{folder}/again", fail=True)
    with pytest.raises(Exception, match="feature label"):
        TF.read_records(spark, f"{folder}/a", "id long, label long").collect()
    with pytest.raises(Exception, match="feature v"):
        TF.read_records(spark, f"{folder}/a", "id long, v array<float>", lengths={"v": 2}).collect()
