from kestrel.plans.images import IMAGE_MANIFEST_SQL, image_manifest_job

from conftest import assert_same_rows


def test_manifest_matches_sql(spark, sf001):
    assert_same_rows(image_manifest_job(spark, sf001), IMAGE_MANIFEST_SQL, sf001, ["image_files"])
