"""Visibility, access and image-store jobs against reference SQL; image sizing by hand cases."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from haat.functions import png
from haat.plans import access as A
from haat.plans import access_sql as QA
from haat.plans import media as Me
from haat.plans import media_sql as QM
from haat.sources.requests import load_requests
from haat.sources.tables import UPLOADS, Market, load_market
from tests.conftest import assert_same, duck_views, scale_dir

WITH_REQUESTS = [(A.resolve_actors, QA.RESOLVE_ACTORS_SQL), (A.effective_roles, QA.EFFECTIVE_ROLES_SQL),
                 (A.audit_roles, QA.AUDIT_ROLES_SQL)]
TABLE_ONLY = [(A.visible_rows_by_viewer, QA.VISIBLE_ROWS_BY_VIEWER_SQL), (A.visible_orders, QA.VISIBLE_ORDERS_SQL),
              (A.visible_order_items, QA.VISIBLE_ORDER_ITEMS_SQL), (A.audit_uploads, QA.AUDIT_UPLOADS_SQL),
              (Me.scan_uploads, QM.SCAN_UPLOADS_SQL), (Me.storage_paths, QM.STORAGE_PATHS_SQL),
              (Me.stale_images, QM.STALE_IMAGES_SQL)]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", WITH_REQUESTS, ids=[f.__name__ for f, _ in WITH_REQUESTS])
def test_request_audits(spark, where, fn, sql):
    path = scale_dir(where)
    assert_same(fn(load_market(spark, path), load_requests(spark, path)), duck_views(path), sql)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", TABLE_ONLY, ids=[f.__name__ for f, _ in TABLE_ONLY])
def test_table_audits(spark, where, fn, sql):
    path = scale_dir(where)
    assert_same(fn(load_market(spark, path)), duck_views(path), sql)


def _png(width: int, height: int, value: int = 7) -> bytes:
    """A flat greyscale PNG built for the test."""
    raw = b"".join(b"\x00" + bytes([value]) * width for _ in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_resize_hand_cases(spark):
    images = [_png(1600, 1200), _png(600, 1200), _png(400, 300), _png(400, 300)[:60]]
    rows = [(i, None, "u", "farmer", "product", f"f{i}.png", "image/jpeg", len(c), c) for i, c in enumerate(images)]
    m = Market(spark, uploads=spark.createDataFrame(rows, UPLOADS))
    got = {r.upload_id: (r.decodable, r.width, r.height, r.out_width, r.out_height)
           for r in Me.resize_images(m).collect()}
    assert got == {0: (True, 1600, 1200, 800, 600), 1: (True, 600, 1200, 300, 600), 2: (True, 400, 300, 400, 300),
                   3: (False, None, None, None, None)}


def test_flat_colour_survives_resizing():
    pixels = png.decode(_png(1000, 500, 42))
    out = png.resize(pixels, *png.fit_size(1000, 500))
    assert out.shape[:2] == (400, 800) and int(out.min()) == int(out.max()) == 42


def _filtered(line, above, kind, bpp):
    """A stored row: the filter's number, then each byte less what the filter predicts."""
    out = [kind]
    for x, value in enumerate(line):
        left, up, corner = (line[x - bpp] if x >= bpp else 0), above[x], (above[x - bpp] if x >= bpp else 0)
        guess = left + up - corner
        nearest = min((abs(guess - left), 0, left), (abs(guess - up), 1, up), (abs(guess - corner), 2, corner))[2]
        out.append((value - [0, left, up, (left + up) // 2, nearest][kind]) % 256)
    return bytes(out)


def _stored(width, height, depth, color, interlace, raw):
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, interlace)
    return png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("width, height, color, depth", [
    (7, 11, 0, 8), (1, 9, 2, 8), (9, 1, 6, 8), (13, 6, 4, 16), (10, 5, 2, 16), (64, 40, 6, 8)])
@pytest.mark.parametrize("interlace", [0, 1])
def test_every_filter_decodes(width, height, color, depth, interlace):
    channels, size = png.CHANNELS[color], depth // 8
    image = np.random.default_rng(width).integers(0, 256, (height, width, channels * size), np.uint8)
    raw = b""
    for x, y, dx, dy in png.INTERLACED if interlace else [(0, 0, 1, 1)]:
        part = image[y::dy, x::dx]
        if part.size:
            lines = [[0] * part[0].size, *part.reshape(len(part), -1).tolist()]
            raw += b"".join(_filtered(lines[i + 1], lines[i], i % 5, channels * size) for i in range(len(part)))
    data = _stored(width, height, depth, color, interlace, raw)
    assert (png.decode(data) == image[:, :, ::size]).all()
    assert png.decode(data[:-20]) is None and png.decode(_stored(width, height + 1, depth, color, interlace, raw)) is None


def test_packed_samples_decode():
    assert png.decode(_stored(10, 1, 1, 0, 0, b"\0\xa0\x40"))[0, :, 0].tolist() == [255, 0, 255, 0, 0, 0, 0, 0, 0, 255]
    assert png.decode(_stored(3, 1, 2, 3, 0, b"\0\x6c"))[0, :, 0].tolist() == [1, 2, 3]


def test_routing(spark):
    rows = [(1, None, "a", "admin", "user", "x.png", "image/png", 10, b"x"),
            (2, None, "b", "customer", "user", "y.png", "image/png", 10, b"y"),
            (3, None, "c", "agent", None, "z.png", "image/png", 10, b"z"),
            (4, None, "d", "agent", "banner", "w.pdf", "application/pdf", 10, b"w")]
    m = Market(spark, uploads=spark.createDataFrame(rows, UPLOADS))
    got = {r.upload_id: (r.folder, r.path.split("/")[0], r.url.endswith(r.path)) for r in Me.route_images(m).collect()}
    assert got == {1: ("farmer-user-image", "farmer-user-image", True), 2: ("customer-image", "customer-image", True),
                   3: ("products-image", "products-image", True)}
    again = {r.upload_id: r.path for r in Me.route_images(m).collect()}
    assert len(set(again.values())) == 3
