from feedmart.session import SESSION_SETTINGS, configure, fresh_path, shared_dir


def test_outputs_go_below_the_sessions_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", None) or root == spark.sparkContext.getConf().get(
        "spark.checkpoint.dir")
    a, b = fresh_path(spark, "out"), fresh_path(spark, "out")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_configure_applies_the_library_settings(spark):
    configure(spark)
    for key, value in SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value
