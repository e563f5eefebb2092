"""Jobs that build a posting calendar from album publish requests."""

from pyspark.sql import DataFrame, SparkSession

from flocklens.operators import publishing
from flocklens.operators.audits import audit_photos
from flocklens.operators.flatten import flatten_photos, filter_latest_scans
from flocklens.operators.replies import parse_replies
from flocklens.sources.outputs import save
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.tables import Tables, open_tables

PUBLISHING_ZONE = "Europe/Berlin"


def load_requests_and_photos(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return requests with their validation status, and photos from each owner's latest scan."""
    listings = filter_latest_scans(
        materialize(parse_replies(tables["responses"], "photos"))
    )
    requests = publishing.validate_requests(
        tables["publish_requests"], audit_photos(listings)
    )
    return materialize(requests), flatten_photos(listings)


def validate_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status, photo counts and projected end date."""
    requests, photos = load_requests_and_photos(open_tables(spark, data_dir))
    counts = publishing.count_excluded(photos, requests.filter("status = 'ok'"))
    last_day_offset = f"int((to_publish - 1) div {len(publishing.DAILY_SLOTS)})"
    return requests.join(counts, "request_id", "left").selectExpr(
        "request_id",
        "status",
        "album_photos",
        "excluded_count",
        "to_publish",
        f"if(to_publish > 0, date_add(since, {last_day_offset}), NULL) AS last_day",
    )


def publication_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    tz: str = PUBLISHING_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Schedule the photos of each requested album, ten per day, in time zone ``tz``.

    Only listings that pass their audit are used. Writes ``calendar``, ``rejected_requests`` with
    the reason, and ``photo_counts`` under ``out_dir``. Nothing is published.
    """
    out_dir = out_dir or new_scratch_path(spark, "calendar")
    requests, photos = load_requests_and_photos(open_tables(spark, data_dir))
    accepted = requests.filter("status = 'ok'")
    save(
        requests.filter("status <> 'ok'").drop("since"), f"{out_dir}/rejected_requests"
    )
    save(publishing.count_excluded(photos, accepted), f"{out_dir}/photo_counts")
    album_photos = publishing.album_photos(photos, accepted)
    photos_to_publish = publishing.exclude_photos(
        album_photos, publishing.get_excluded_keys(accepted)
    )
    return save(
        publishing.assign_publish_slots(photos_to_publish, tz), f"{out_dir}/calendar"
    )


def find_calendar_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    tz: str = PUBLISHING_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Find requests that would post to the same group at the same time, without rescheduling.

    Writes the calendar and ``clashes``, which lists every request per conflicting group and time.
    """
    out_dir = out_dir or new_scratch_path(spark, "conflicts")
    calendar = publication_calendar(spark, data_dir, tz=tz, out_dir=out_dir)
    slot_claims = materialize(publishing.count_slot_claims(calendar))
    save(
        slot_claims.filter("claims > 1").drop("rival_id", "new_rivals"),
        f"{out_dir}/clashes",
    )
    return publishing.summarize_conflicts_by_request(slot_claims)
