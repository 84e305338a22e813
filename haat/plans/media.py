"""Jobs over uploaded images and the image store listing.

Admission, routing and path handling are column expressions. PNG content is decoded
and resized inside Arrow batches. JPEG, GIF and BMP content is first stored as files,
since Spark decodes these in the JVM but only from files. The content column is never
read for rejected uploads.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haat.functions import png
from haat.functions.columns import is_true, uuid_from
from haat.functions.pictures import FORMATS
from haat.operators.batch import requested
from haat.session import setting, work_dir
from haat.sources.picture_files import load_pictures, name_in, spread_pictures, store_files
from haat.sources.tables import Market, load_market

# The decoding code travels with each task, so executors need only pyarrow and numpy.
cloudpickle.register_pickle_by_value(png)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_UPLOAD_BYTES = 10 * 1024 * 1024
MAX_WIDTH, MAX_HEIGHT = 800, 600
IMAGES_PER_BATCH = 16
PUBLIC_BASE_URL = "https://media.agrimarket.invalid/storage/v1/object/public/"
# Store folders, in the order URLs are matched against them.
FOLDERS = ("farmer-user-image", "customer-image", "agent-user-image", "products-image")


def folder_for(image_type: str | Column, role: str | Column) -> Column:
    """Profile photos go by role (others to the farmer folder); everything else to products."""
    t = F.col(image_type) if isinstance(image_type, str) else image_type
    r = F.col(role) if isinstance(role, str) else role
    by_role = (F.when(r == "farmer", "farmer-user-image").when(r == "customer", "customer-image")
               .when(r == "agent", "agent-user-image").otherwise("farmer-user-image"))
    return F.when(F.coalesce(t == "user", F.lit(False)), by_role).otherwise(F.lit("products-image"))


def admission_code(mimetype: str = "mimetype", length: str = "length") -> Column:
    is_image = F.coalesce(F.col(mimetype).startswith("image/"), F.lit(False))
    return (F.when(~is_image, "INVALID_FILE_TYPE").when(F.col(length) > MAX_UPLOAD_BYTES, "FILE_TOO_LARGE")
            .otherwise("OK"))


def scan_uploads(m: Market) -> DataFrame:
    """Admit declared image types up to 10 MiB; content is not read here."""
    code = admission_code()
    return m.uploads.select("upload_id", code.alias("code")).withColumn("admitted", F.col("code") == "OK")


def admitted(m: Market) -> DataFrame:
    return m.uploads.filter(admission_code() == "OK")


RESIZED = "decodable boolean, width int, height int, out_width int, out_height int, pixels binary"


def _measured(content: bytes | None) -> tuple:
    """The values of ``RESIZED`` for one file."""
    pixels = png.decode(content)
    if pixels is None:
        return False, None, None, None, None, None
    height, width = pixels.shape[:2]
    size = png.fit_size(width, height, MAX_WIDTH, MAX_HEIGHT)
    return True, width, height, *size, png.resize(pixels, *size).tobytes()


def resize_content(df: DataFrame) -> DataFrame:
    """Replace the column ``content`` of uploads by the image fitted inside 800 by 600 and its sizes."""
    spark, df = df.sparkSession, spread_pictures(df)
    out = work_dir(spark, "pictures")
    # Told by the first bytes, whatever the declared type.
    in_files = F.coalesce(reduce(Column.__or__, (
        F.startswith("content", F.lit(start)) for name, (start, _) in FORMATS.items() if name != "png")), F.lit(False))
    store_files(df.filter(in_files).select(F.col("upload_id").alias("name"), "content"), f"{out}/files")
    number = name_in().cast("long").alias("upload_id")
    files = load_pictures(spark, f"{out}/files", out, MAX_WIDTH, MAX_HEIGHT).select(
        "file", number, F.col("readable").alias("decodable"))
    sizes = spark.read.parquet(f"{out}/fitted")
    others = df.drop("content").join(files.join(sizes, "file", "left").drop("file"), "upload_id")
    resized = _resize_png(df.filter(~in_files))
    return resized.unionByName(others.select(resized.columns))


def _resize_png(df: DataFrame) -> DataFrame:
    kept = [field for field in df.schema if field.name != "content"]
    added = StructType.fromDDL(RESIZED)
    arrow, names = to_arrow_schema(added), [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measured(content) for content in batch.column("content").to_pylist()]
            new = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *new], names + arrow.names)

    return df.mapInArrow(run, StructType(kept + added.fields))


def resize_images(m: Market) -> DataFrame:
    """Decode every admitted upload and fit it inside 800 by 600 without enlarging."""
    return resize_content(admitted(m).select("upload_id", "content"))


def few_images_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Arrow batches of a few rows for what runs inside, since one upload can take 10 MiB."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", IMAGES_PER_BATCH)


def image_path(folder: Column) -> Column:
    """Where the image of an upload is stored."""
    return F.concat(folder, F.lit("/"), uuid_from(F.lit("upload"), F.col("upload_id")), F.lit(".jpg"))


def route_images(m: Market, base_url: str = PUBLIC_BASE_URL, carried: tuple[str, ...] = ()) -> DataFrame:
    """Folder, object path and public URL of every admitted upload, with the ``carried`` upload columns."""
    a = admitted(m).select("upload_id", folder_for("image_type", "role").alias("folder"), *carried)
    return a.withColumn("path", image_path(F.col("folder"))).withColumn("url", F.concat(F.lit(base_url), F.col("path")))


def object_path(url: str | Column) -> Column:
    """Store path of an image URL: first folder name found in it, then its last segment."""
    u = F.col(url) if isinstance(url, str) else url
    folder = F.lit(FOLDERS[-1])
    for name in reversed(FOLDERS):
        folder = F.when(u.contains(name), F.lit(name)).otherwise(folder)
    return F.concat(folder, F.lit("/"), F.substring_index(u, "/", -1))


def storage_paths(m: Market) -> DataFrame:
    """Store path of every user and product image URL."""
    users = m.users.filter(F.col("image_url").isNotNull()).select(
        F.lit("user").alias("owner_kind"), F.col("id").alias("owner_id"), object_path("image_url").alias("path"))
    products = m.products.filter(F.col("image_url").isNotNull()).select(
        F.lit("product").alias("owner_kind"), F.col("id").alias("owner_id"), object_path("image_url").alias("path"))
    return users.unionByName(products)


def live_paths(m: Market) -> DataFrame:
    users = m.users.filter(F.col("image_url").isNotNull()).select(object_path("image_url").alias("path"))
    products = m.products.filter(F.col("image_url").isNotNull() & F.coalesce(F.col("is_active"), F.lit(True))).select(
        object_path("image_url").alias("path"))
    return users.unionByName(products)


def stale_images(m: Market) -> DataFrame:
    """Stored objects no live user or product image refers to; nothing is deleted."""
    return m.stored_objects.join(live_paths(m), "path", "left_anti").select("path", "size", "last_modified")


def apply_profile_photos(m: Market, out: str, base_url: str = PUBLIC_BASE_URL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Take in all profile photos: outcomes, users with their new pictures, and replaced pictures.

    Photos are checked, resized and stored under ``out/photos`` by folder; those
    whose content is no image stay there with ``decodable`` false. Whether a photo
    is accepted does not depend on others, and each user's last accepted one is
    their picture. Every picture it replaces is listed by its path in the store.
    """
    spark = m.spark
    photos = m.uploads.filter(F.col("image_type") == "user")
    owners = requested(m.users, "id", photos, "uploader_id").select(
        F.col("id").alias("user_id"), F.col("role").alias("user_role"), "is_active")
    code = (F.when(F.col("user_id").isNull(), "USER_NOT_FOUND").when(~is_true("is_active"), "ACCOUNT_INACTIVE")
            .otherwise(admission_code()))
    judged = photos.join(owners, F.col("uploader_id") == F.col("user_id"), "left").withColumn("code", code)
    folder = folder_for(F.lit("user"), F.coalesce("user_role", F.lit("")))
    admitted_photos = judged.filter(F.col("code") == "OK").select(
        "upload_id", "user_id", "received_at", folder.alias("folder"), image_path(folder).alias("path"), "content")
    with few_images_at_once(spark):
        resize_content(admitted_photos).write.partitionBy("decodable", "folder").parquet(f"{out}/photos")
    stored = spark.read.schema("upload_id long, user_id string, received_at timestamp, path string, decodable boolean").parquet(
        f"{out}/photos")
    taken = stored.filter("decodable")
    last = taken.groupBy("user_id").agg(F.max(F.struct("received_at", "upload_id", "path")).alias("last"))

    refused = judged.filter(F.col("code") != "OK").select(
        "upload_id", F.col("uploader_id").alias("user_id"), "code", F.lit(False).alias("current"))
    outcomes = stored.join(last, "user_id", "left").select(
        "upload_id", "user_id", F.when(F.col("decodable"), "OK").otherwise("UPLOAD_FAILED").alias("code"),
        (F.col("decodable") & (F.col("upload_id") == F.col("last.upload_id"))).alias("current")).unionByName(refused)
    pictures = last.select(F.col("user_id").alias("id"), F.concat(F.lit(base_url), "last.path").alias("new_url"))
    users = m.users.join(pictures, "id", "left").withColumn("image_url", F.coalesce("new_url", "image_url")).select(
        *m.users.columns)
    before = m.users.filter(F.col("image_url").isNotNull()).join(pictures, "id", "left_semi").select(
        F.col("id").alias("user_id"), object_path("image_url").alias("path"))
    earlier = taken.join(last, "user_id").filter(F.col("upload_id") != F.col("last.upload_id")).select(
        "user_id", taken["path"])
    return outcomes, users, before.unionByName(earlier)


def scan_uploads_job(spark: SparkSession, path: str) -> DataFrame:
    return scan_uploads(load_market(spark, path))


def resize_images_job(spark: SparkSession, path: str) -> DataFrame:
    """Resize admitted uploads, store the pixels and list the undecodable files."""
    m = load_market(spark, path)
    out = work_dir(spark, "resized")
    with few_images_at_once(spark):
        resize_images(m).write.parquet(f"{out}/images")
    stored = spark.read.parquet(f"{out}/images")
    stored.filter(~F.col("decodable")).select("upload_id").join(
        m.uploads.select("upload_id", "file_name", "mimetype", "length"), "upload_id").write.parquet(f"{out}/undecodable")
    return stored.drop("pixels")


def route_images_job(spark: SparkSession, path: str) -> DataFrame:
    """Route admitted uploads and write their content partitioned by folder."""
    m = load_market(spark, path)
    out = work_dir(spark, "routed")
    route_images(m, carried=("content",)).write.partitionBy("folder").parquet(f"{out}/images")
    return spark.read.parquet(f"{out}/images").select("upload_id", "folder", "path", "url")


def storage_paths_job(spark: SparkSession, path: str) -> DataFrame:
    return storage_paths(load_market(spark, path))


def stale_images_job(spark: SparkSession, path: str) -> DataFrame:
    return stale_images(load_market(spark, path))


def apply_profile_photos_job(spark: SparkSession, path: str) -> DataFrame:
    """Take in all profile photos; store outcomes, users and the pictures to remove."""
    out = work_dir(spark, "profile-photos")
    outcomes, users, replaced = apply_profile_photos(load_market(spark, path), out)
    users.write.parquet(f"{out}/users.parquet")
    replaced.write.parquet(f"{out}/replaced")
    return outcomes
