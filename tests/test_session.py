from reelpulse.session import scale_conf


def test_scale_conf_sizes_partitions_from_input():
    conf = scale_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    small = scale_conf(1 << 30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
