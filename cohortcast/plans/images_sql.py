"""DuckDB reference queries for :mod:`cohortcast.plans.images`. They use brute force and suit small tables only."""

# Coalesce the pixels because DuckDB's distance functions reject null list elements, even in filtered-out rows.
USABLE_IMAGES = """
SELECT * REPLACE ([coalesce(pixel, 0) FOR pixel IN pixels] AS pixels) FROM digit_images
WHERE len(pixels) = 64 AND list_count(pixels) = 64
"""

_LABELLED = f"(SELECT * FROM ({USABLE_IMAGES}) WHERE label IS NOT NULL)"


def _unnest_pixels_sql(images_query: str) -> str:
    return f"(SELECT image_id, label, generate_subscripts(pixels, 1) AS place, unnest(pixels) AS pixel FROM ({images_query}))"


def _rescale_sql(scale_expr: str) -> str:
    return f"""
    SELECT image_id, label, list(scaled ORDER BY place) AS features
    FROM (SELECT *, {scale_expr} AS scaled FROM {_unnest_pixels_sql(USABLE_IMAGES)} WINDOW w AS (PARTITION BY place))
    GROUP BY image_id, label"""


def _centroids_sql(images_query: str) -> str:
    return f"""
    SELECT label, n_images, list(mean ORDER BY place) AS centroid
    FROM (SELECT label, place, count(*) AS n_images, avg(pixel) AS mean FROM {_unnest_pixels_sql(images_query)} GROUP BY label, place)
    GROUP BY label, n_images"""


DATASET_SUMMARY = f"""
SELECT (SELECT count(*) FROM digit_images) AS n_images, count(*) AS n_samples,
  (SELECT count(*) FROM digit_images) - count(*) AS n_rejected, max(len(pixels))::INT AS n_features,
  count(DISTINCT label)::INT AS n_classes, count(*) - count(label) AS n_unlabelled
FROM ({USABLE_IMAGES})
"""

STANDARDIZED_IMAGES = _rescale_sql(
    "coalesce((pixel - avg(pixel) OVER w) / nullif(stddev_pop(pixel) OVER w, 0), 0)"
)

MINMAX_SCALED_IMAGES = _rescale_sql(
    "(pixel - min(pixel) OVER w) / nullif(max(pixel) OVER w - min(pixel) OVER w, 0)"
)

UNIT_LENGTH_IMAGES = f"""
SELECT image_id, label, norm, [coalesce(pixel / nullif(norm, 0), 0) FOR pixel IN pixels] AS features
FROM (SELECT *, sqrt(list_dot_product(pixels, pixels)) AS norm FROM ({USABLE_IMAGES}))
"""

CLASS_CENTROIDS = _centroids_sql(_LABELLED)

ORDERED_FOLDS = f"""
SELECT *, fold = 0 AS held_out
FROM (SELECT image_id, label, (ntile(4) OVER (PARTITION BY label ORDER BY image_id) - 1)::INT AS fold FROM {_LABELLED})
"""

NEAREST_CENTROID_ACCURACY = f"""
WITH dealt AS (SELECT * FROM {_LABELLED} JOIN ({ORDERED_FOLDS}) USING (image_id, label)),
predicted AS (
  SELECT held_out, d.label = first(c.label ORDER BY list_distance(pixels, centroid), c.label) AS correct
  FROM dealt d, ({_centroids_sql("SELECT * FROM dealt WHERE NOT held_out")}) c GROUP BY image_id, held_out, d.label)
SELECT CASE WHEN held_out THEN 'test' ELSE 'train' END AS split, count(*) AS n_images,
  count(*) FILTER (correct) AS n_correct, 100 * n_correct / n_images AS accuracy
FROM predicted GROUP BY held_out
"""

CLASS_SILHOUETTES = f"""
WITH to_classes AS (
  SELECT i.image_id, i.label, i.label = other.label AS own, avg(list_distance(i.pixels, other.pixels) ** 2) AS mean
  FROM {_LABELLED} i JOIN {_LABELLED} other ON i.image_id <> other.image_id GROUP BY i.image_id, i.label, other.label),
scores AS (
  SELECT label, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b,
    coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
  FROM to_classes GROUP BY image_id, label)
SELECT label, count(*) AS n_images, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY label
"""

TEN_NEAREST_IMAGES = f"""
SELECT image_id, row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbour_id)::INT AS place,
  neighbour_id, distance
FROM (
  SELECT i.image_id, other.image_id AS neighbour_id, list_distance(i.pixels, other.pixels) AS distance
  FROM ({USABLE_IMAGES}) i JOIN ({USABLE_IMAGES}) other ON i.image_id <> other.image_id)
QUALIFY place <= 10
"""
