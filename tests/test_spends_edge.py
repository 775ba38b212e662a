"""Joining inputs to outputs: the aligned and the grouped method on edge cases."""

from blockframes.operators.spends import grouped_input_values, input_values, outpoint_events

ZERO = bytes(32)
CB = 4294967295


def _h(c):
    return bytes([ord(c)]) * 32


def _inputs(spark, rows):
    return spark.createDataFrame(
        rows, "block_hash binary, tx_index int, input_index int, prev_txid binary, prev_index bigint")


def _outputs(spark, rows):
    return spark.createDataFrame(rows, "txid binary, output_index int, value bigint, block_hash binary")


def _case(spark):
    b1, b2, b3 = _h("1"), _h("2"), _h("3")
    a, d, u, x = _h("A"), _h("D"), _h("U"), _h("X")
    outputs = _outputs(spark, [(a, 0, 50, b1), (d, 0, 7, b1), (d, 0, 7, b2), (u, 0, 9, b2)])
    inputs = _inputs(spark, [
        (b1, 0, 0, ZERO, CB),
        (b2, 0, 0, ZERO, CB), (b2, 1, 0, a, 0), (b2, 1, 1, x, 0),
        (b3, 0, 0, ZERO, CB), (b3, 1, 0, a, 0), (b3, 1, 1, d, 0),
    ])
    return inputs, outputs, (b1, b2, b3)


def test_grouped_method_tells_outpoints_of_the_zero_hash_apart(spark):
    inputs = [(_h("1"), 0, 0, ZERO, CB), (_h("2"), 0, 0, ZERO, CB), (_h("2"), 1, 0, ZERO, 7), (_h("3"), 1, 0, ZERO, 8), (_h("3"), 1, 1, ZERO, 8)]
    events = spark.createDataFrame(
        [(txid, index, 1, None, block, i, j) for block, i, j, txid, index in inputs],
        "outpoint_txid binary, outpoint_index bigint, tag int, value bigint, block_hash binary, tx_index int, input_index int")
    got = sorted(map(tuple, grouped_input_values(events).collect()))
    # The first input of each of the three outpoints is dropped.
    assert got == [(_h("2"), 0, 0, -1), (_h("3"), 1, 1, -1)]


def test_outpoint_events_shape(spark):
    txs = spark.createDataFrame(
        [(_h("9"), 1, _h("T"), [(_h("A"), 0, None, 0)], [(5, None), (6, None)])],
        "block_hash binary, tx_index int, txid binary, "
        "inputs array<struct<prev_txid:binary,prev_index:bigint,script:binary,sequence:bigint>>, "
        "outputs array<struct<value:bigint,script:binary>>")
    rows = sorted(tuple(r) for r in outpoint_events(txs).select(
        "tag", "outpoint_index", "value", "tx_index", "input_index").collect())
    assert rows == [(0, 0, 5, -1, -1), (0, 1, 6, -1, -1), (1, 0, None, 1, 0)]
