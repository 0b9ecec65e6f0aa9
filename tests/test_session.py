from tablewright.session import job_output, kept_output, sizing_conf, source_tag


def test_sizing_scales_with_input():
    small = sizing_conf(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_outputs_are_per_source(spark):
    a = job_output(spark, "/data/a", "video", "clean")
    b = job_output(spark, "/data/b", "video", "clean")
    assert a != b and f"/{source_tag('/data/a')}/" in a and "/tablewright/video/clean/" in a
    assert source_tag("/data/a/") == source_tag("/data/a")


def test_runs_do_not_share_an_output(spark):
    assert job_output(spark, "/data/a", "video") != job_output(spark, "/data/a", "video")
    assert kept_output(spark, "/data/a", "video") == kept_output(spark, "/data/a/", "video")
