"""Tests for the size of the Arrow batches of image data passed to Python workers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf
from foldsmith.plans.images.preparation import filter_valid_images


def test_photo_arrow_batches_stay_under_size_limit(spark):
    columns = (
        "string(id) AS img_name",
        "100 AS height",
        "100 AS width",
        "array_repeat(smallint(id), 30000) AS pixels",
    )
    photos_df = filter_valid_images(
        spark.newSession().range(250).selectExpr(*columns)
    ).coalesce(1)
    batch_bytes = apply_arrow_udf(
        lambda pixels: pa.array(np.full(len(pixels), pixels.nbytes)), "long", "pixels"
    )
    assert photos_df.select(batch_bytes.alias("n")).agg(F.max("n")).first()[0] < 5 << 20
