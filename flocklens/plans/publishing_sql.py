"""DuckDB SQL equivalents of the publishing jobs."""

from flocklens.plans.common_sql import PHOTO_SCANS, SCANS

REQUESTS = """
requests AS (
    SELECT *,
           CASE WHEN regexp_full_match(since_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_cast(since_dt AS DATE) END AS since,
           CASE WHEN source_id IS NULL OR album_id IS NULL OR to_group IS NULL OR since IS NULL
                    THEN 'bad_request'
                WHEN scan_id IS NULL THEN 'not_scanned'
                WHEN received <> declared_count THEN 'incomplete'
                ELSE 'ok' END AS status
    FROM publish_requests
    LEFT JOIN (
        FROM photo_scans QUALIFY scan_id = max(scan_id) OVER (PARTITION BY source_id)
    ) USING (source_id)
),
albums AS (
    SELECT request_id, to_group, since, photo_key, page_offset, item_no,
           coalesce(list_contains(excluded_photos, photo_key), false) AS is_excluded
    FROM requests JOIN photos USING (scan_id, source_id, album_id) WHERE status = 'ok'
)
"""

VALIDATE_PUBLISH_REQUESTS = f"""
WITH {SCANS}, {PHOTO_SCANS}, {REQUESTS}
SELECT request_id, status, album_photos, excluded_count, to_publish,
       CASE WHEN to_publish > 0 THEN since + ((to_publish - 1) // 10)::INT END AS last_day
FROM requests
LEFT JOIN (
    SELECT request_id, count(item_no) AS album_photos,
           count(DISTINCT photo_key) FILTER (is_excluded) AS excluded_count,
           count(*) FILTER (NOT is_excluded) AS to_publish
    FROM requests LEFT JOIN albums USING (request_id) WHERE status = 'ok' GROUP BY request_id
) USING (request_id)
"""

PUBLICATION_CALENDAR = f"""
WITH {SCANS}, {PHOTO_SCANS}, {REQUESTS}
SELECT request_id, slot_no, -to_group AS owner_id, 1 AS from_group,
       'photo' || photo_key AS attachments,
       since + to_days((slot_no // 10)::INT) + INTERVAL 44 MINUTE
           + to_hours([6, 7, 11, 12, 17, 19, 20, 21, 22, 23][slot_no % 10 + 1]) AS post_time,
       epoch(post_time AT TIME ZONE 'Europe/Berlin')::BIGINT AS publish_date
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY page_offset, item_no) - 1 AS slot_no
    FROM albums WHERE NOT is_excluded
)
"""

CALENDAR_CONFLICTS = f"""
WITH calendar AS ({PUBLICATION_CALENDAR})
SELECT own.request_id, -own.owner_id AS to_group, count(DISTINCT own.post_time) AS slot_count,
       count(DISTINCT rival.post_time) AS clashing_slots,
       count(DISTINCT rival.request_id) AS rivals, min(rival.request_id) AS first_rival_id,
       min(rival.post_time) AS first_clash_time, max(rival.post_time) AS last_clash_time
FROM calendar own
LEFT JOIN calendar rival
    ON (own.owner_id, own.post_time) = (rival.owner_id, rival.post_time)
    AND own.request_id <> rival.request_id
GROUP BY own.request_id, own.owner_id
"""
