"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views under their own names and computes, by brute
force, what the matching Spark query returns; the tests compare the two.
"""

# A pixels vector is valid when it is present, holds 900 values and none is null or non-finite.
_VALID = (
    "pixels IS NOT NULL AND len(pixels) = 900 AND list_count(pixels) = 900 "
    "AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN pixels])"
)

# Valid vectors exploded to one row per (sample, element position).
_ELEMENTS = f"""
valid AS (SELECT sample_id, label, file, pixels FROM face_samples WHERE {_VALID}),
elems AS (SELECT sample_id, label, UNNEST(pixels) AS x, UNNEST(range(900)) AS i FROM valid)"""

_CENTROID_ELEMENTS = f"""WITH {_ELEMENTS},
cent AS (SELECT label, i, avg(x) AS m FROM elems GROUP BY label, i)"""

FILTER_LABEL = """
SELECT sample_id, label, file FROM face_samples WHERE label = 'Maelis Okonkwo-Varga'
"""

DISTINCT_LABELS = """
SELECT row_number() OVER (ORDER BY label) - 1 AS rank, label
FROM (SELECT DISTINCT label FROM face_samples)
"""

VALIDATE_SAMPLES = """
SELECT sample_id, reason, n_values FROM (
  SELECT sample_id,
         CASE WHEN pixels IS NULL THEN 'null'
              WHEN len(pixels) <> 900 THEN 'length'
              WHEN list_count(pixels) <> len(pixels) THEN 'null_value'
              WHEN list_bool_or([isnan(x) OR isinf(x) FOR x IN pixels]) THEN 'non_finite'
         END AS reason,
         CAST(len(pixels) AS INTEGER) AS n_values
  FROM face_samples)
WHERE reason IS NOT NULL
"""

MEAN_VECTOR = f"""
WITH {_ELEMENTS},
m AS (SELECT i, avg(x) AS m FROM elems GROUP BY i)
SELECT (SELECT count(*) FROM valid) AS n, list(m ORDER BY i) AS mean FROM m
"""

CLASS_CENTROIDS = f"""
{_CENTROID_ELEMENTS}
SELECT c.label, n, centroid
FROM (SELECT label, list(m ORDER BY i) AS centroid FROM cent GROUP BY label) c
JOIN (SELECT label, count(*) AS n FROM valid GROUP BY label) k USING (label)
"""

DISTANCE_TO_CENTROID = f"""
{_CENTROID_ELEMENTS}
SELECT e.sample_id, e.label, sqrt(sum((e.x - c.m) * (e.x - c.m))) AS distance
FROM elems e JOIN cent c ON e.label = c.label AND e.i = c.i
GROUP BY e.sample_id, e.label
"""

CLASS_RADIUS = f"""
{_CENTROID_ELEMENTS},
dist AS (SELECT e.sample_id, e.label, sqrt(sum((e.x - c.m) * (e.x - c.m))) AS distance
         FROM elems e JOIN cent c ON e.label = c.label AND e.i = c.i
         GROUP BY e.sample_id, e.label)
SELECT label, max(distance) AS radius FROM dist GROUP BY label
"""

_PAIR_DISTANCES = f"""
{_CENTROID_ELEMENTS},
pairs AS (SELECT a.label AS label_a, b.label AS label_b, sqrt(sum((a.m - b.m) * (a.m - b.m))) AS distance
          FROM cent a JOIN cent b ON a.i = b.i AND a.label < b.label
          GROUP BY a.label, b.label)"""

CENTROID_DISTANCES = f"""
{_PAIR_DISTANCES}
SELECT label_a, label_b, distance FROM pairs
"""

CLOSEST_CLASS_PAIR = f"""
{_PAIR_DISTANCES}
SELECT label_a, label_b, distance FROM pairs ORDER BY distance, label_a, label_b LIMIT 1
"""

CLOSEST_SAMPLE_PAIR = f"""
{_PAIR_DISTANCES},
best AS (SELECT label_a, label_b FROM pairs ORDER BY distance, label_a, label_b LIMIT 1),
sd AS (SELECT a.sample_id AS sample_a, b.sample_id AS sample_b,
              sqrt(sum((a.x - b.x) * (a.x - b.x))) AS distance
       FROM best
       JOIN elems a ON a.label = best.label_a
       JOIN elems b ON b.label = best.label_b AND a.i = b.i
       GROUP BY a.sample_id, b.sample_id)
SELECT sample_a, sample_b, fa.file AS file_a, fb.file AS file_b, distance
FROM sd JOIN valid fa ON fa.sample_id = sd.sample_a JOIN valid fb ON fb.sample_id = sd.sample_b
ORDER BY distance, sample_a, sample_b LIMIT 1
"""

CROSS_CLASS_DISTANCES = f"""
WITH {_ELEMENTS},
other AS (SELECT min(label) AS label FROM valid WHERE label <> 'Maelis Okonkwo-Varga')
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, sqrt(sum((a.x - b.x) * (a.x - b.x))) AS distance
FROM elems a JOIN elems b ON a.i = b.i
WHERE a.label = 'Maelis Okonkwo-Varga' AND b.label = (SELECT label FROM other)
GROUP BY a.sample_id, b.sample_id
"""

SPLIT_SAMPLES = """
WITH s AS (SELECT sample_id, nfc_normalize(label) AS label FROM face_samples),
sizes AS (SELECT label, count(*) AS n FROM s GROUP BY label),
ranked AS (SELECT s.sample_id, s.label,
                  row_number() OVER (PARTITION BY s.label ORDER BY md5('1957:' || s.sample_id), s.sample_id) AS r
           FROM s JOIN sizes USING (label) WHERE sizes.n >= 3)
SELECT sample_id, label, CASE WHEN r <= 3 THEN 'test' ELSE 'train' END AS split FROM ranked
"""

PREFIX_LABEL = "SELECT file_id, substring(file, 1, 3) AS label FROM flat_files"

SCAN_FLAT_FILES = "SELECT file_id, file, substring(file, 1, 3) AS label FROM flat_files"

SCAN_LABELED_FILES = """
SELECT photo_id, path, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS file
FROM photo_images
"""

FILTER_DECODABLE = "SELECT photo_id, file FROM photo_images WHERE NOT suffix(file, 'HEIC')"

FILTER_NEEDS_TRANSCODE = "SELECT photo_id, file FROM photo_images WHERE contains(file, '.HEIC')"

TRANSCODED_NAME = "SELECT photo_id, replace(file, '.HEIC', '.jpg') AS new_file FROM photo_images"

THUMBNAIL_NAME = """
SELECT b.box_id, p.file || '-' || CAST(b.x AS VARCHAR) || '.jpg' AS name
FROM (SELECT DISTINCT box_id, photo_id, x FROM photo_boxes) b
LEFT JOIN photo_images p USING (photo_id)
"""

FILTER_MIN_SIZE = "SELECT * FROM photo_boxes WHERE w >= 250 AND h >= 250"

DATASET_SHAPE = """
SELECT image.height AS height, image.width AS width, count(*) AS n
FROM flat_files WHERE image IS NOT NULL GROUP BY ALL
"""

DECODE_IMAGES = """
SELECT photo_id, ok AS decoded,
       CASE WHEN ok THEN image.height END AS height,
       CASE WHEN ok THEN image.width END AS width,
       CASE WHEN ok THEN image.nChannels END AS channels
FROM (SELECT photo_id, image,
             coalesce(image IS NOT NULL AND octet_length(image.data) = image.height * image.width * image.nChannels, false) AS ok
      FROM photo_images)
"""

FILE_ORDINAL = """
SELECT photo_id, label, file,
       CAST(row_number() OVER (PARTITION BY label ORDER BY file, photo_id) AS INTEGER) AS ordinal
FROM photo_images WHERE NOT suffix(file, 'HEIC')
"""

LABEL_DICTIONARY = """
SELECT row_number() OVER (ORDER BY label) - 1 AS label_id, label
FROM (SELECT DISTINCT substring(file, 1, 3) AS label FROM flat_files)
"""

LABEL_RUN_IDS = """
WITH l AS (SELECT file_id, modified, substring(file, 1, 3) AS label FROM flat_files),
c AS (SELECT file_id, modified, label,
             CASE WHEN lag(label) OVER (ORDER BY modified, file_id) IS DISTINCT FROM label
                       AND row_number() OVER (ORDER BY modified, file_id) > 1 THEN 1 ELSE 0 END AS change
      FROM l)
SELECT file_id, label, sum(change) OVER (ORDER BY modified, file_id ROWS UNBOUNDED PRECEDING) AS label_id FROM c
"""

READ_COLUMN_CSV = """
SELECT line_no AS sample_id,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM label_lines
"""

LOAD_CSV_SAMPLES = """
WITH m AS (SELECT line_no, string_split(line, ',') AS f FROM matrix_lines),
p AS (SELECT line_no, f, [TRY_CAST(x AS DOUBLE) FOR x IN f] AS v FROM m),
good AS (SELECT line_no, v FROM p
         WHERE len(f) = 900 AND list_count(v) = 900
           AND NOT list_bool_or([trim(x) = '' FOR x IN f])
           AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN v])),
lab AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS label FROM label_lines),
fil AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS file FROM file_lines)
SELECT good.line_no AS sample_id, label, file, v AS features
FROM good JOIN lab USING (line_no) JOIN fil USING (line_no)
"""

WRITE_COLUMN_CSV = """
SELECT row_number() OVER (ORDER BY sample_id) - 1 AS line_no, sample_id,
       CASE WHEN regexp_matches(label, '[,"\\r\\n]') THEN '"' || replace(label, '"', '""') || '"' ELSE label END AS line
FROM face_samples
"""

PHOTO_INTAKE_REPORT = """
WITH photos AS (
  SELECT photo_id, nfc_normalize(label) AS label, file LIKE '%HEIC' AS unconverted, image.width AS width, image.height AS height,
         coalesce(octet_length(image['data']) = image.height * image.width * image['nChannels'], false) AS decoded
  FROM photo_images
), boxes AS (
  SELECT DISTINCT photo_id, x, y, w, h FROM photo_boxes WHERE w >= 250 AND h >= 250
), faces AS (
  SELECT photo_id, count(*) AS n FROM boxes JOIN photos USING (photo_id)
  WHERE decoded AND x < width AND y < height AND x + w > 0 AND y + h > 0 GROUP BY photo_id
), steps AS (
  SELECT label, unconverted, decoded, coalesce(n, 0) AS n FROM photos LEFT JOIN faces USING (photo_id)
)
SELECT label, count(*) AS photos, count(*) FILTER (unconverted) AS unconverted,
       count(*) FILTER (NOT unconverted AND NOT decoded) AS undecodable,
       count(*) FILTER (NOT unconverted AND decoded AND n = 0) AS without_face,
       count(*) FILTER (NOT unconverted AND decoded AND n > 0) AS with_face,
       coalesce(sum(n) FILTER (NOT unconverted AND decoded AND n > 0), 0)::BIGINT AS faces
FROM steps GROUP BY label
"""
