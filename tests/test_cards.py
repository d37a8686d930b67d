"""Request cards against a direct construction from their parts."""

from marquee import jobs
from marquee.operators.html_poster import poster_path
from marquee.plans.cards import MOVIE_PAGE_BASE, SITE_ORIGIN
from tests.helpers import data_dir


def test_request_cards_match_their_parts(spark):
    root = data_dir("sf0.001")
    cards = {(r.request_id, r["rank"]): r for r in jobs.request_movie_cards(spark, root).collect()}
    answers = jobs.route_requests(spark, root).collect()
    first_ext = {r.title: r.ext_id for r in jobs.title_to_ext_id(spark, root).collect()}
    pages = {r.ext_id: r.html for r in spark.read.parquet(f"{root}/movie_pages.parquet").collect()}
    assert len(cards) == len(answers)
    for a in answers:
        card = cards[(a.request_id, a["rank"])]
        ext_id = first_ext.get(a.title) if a.title is not None else None
        path = poster_path(pages.get(ext_id)) if ext_id in pages else None
        assert card.movie_id == a.movie_id and card.ext_id == ext_id
        assert card.link == MOVIE_PAGE_BASE + ("" if ext_id is None else str(ext_id))
        assert card.poster_url == (None if path is None else SITE_ORIGIN + path)
        assert card.status == (404 if path is None else 200)
