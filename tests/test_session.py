from quayside import build_session


def test_defaults_do_not_override_existing_config(spark, configure):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    configure({"spark.sql.files.openCostInBytes": "7m"})
    assert build_session().conf.get("spark.sql.files.openCostInBytes") == "7m"
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Honolulu"
