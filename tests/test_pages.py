"""Rating-page jobs: answers, profiles, samples and slates."""

import hashlib

import pytest
from reelrank.plans import movies, pages
from tests.conftest import check_against_sql, duck_run, to_pandas

CASES = [
    (pages.encode_labels, pages.ENCODE_LABELS_SQL, None),
    (pages.build_profiles, pages.BUILD_PROFILES_SQL, None),
    (pages.save_profiles, pages.SAVE_PROFILES_SQL, ["user_id", "movie_id"]),
    (pages.profile_summary, pages.PROFILE_SUMMARY_SQL, ["session_id"]),
    (pages.answer_label_rates, pages.ANSWER_LABEL_RATES_SQL, ["movie_id"]),
    (pages.sample_users_exact, pages.SAMPLE_USERS_EXACT_SQL, None),
    (pages.sample_users_bernoulli, pages.SAMPLE_USERS_BERNOULLI_SQL, None),
    (pages.sample_genres, pages.SAMPLE_GENRES_SQL, None),
    (pages.random_movie_per_genre, pages.RANDOM_MOVIE_PER_GENRE_SQL, None),
    (pages.diverse_slate_top, pages.DIVERSE_SLATE_TOP_SQL, None),
    (pages.slate_cards, pages.SLATE_CARDS_SQL, None),
    (pages.genre_slate_coverage, pages.GENRE_SLATE_COVERAGE_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, sort_by=keys)


def h(text):
    return hashlib.md5(("42:" + text).encode("utf-8")).hexdigest()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_diverse_slate_random_against_a_direct_loop(spark, request, folder):
    """Replays the draw slate by slate in plain Python over the same inputs."""
    data_dir = request.getfixturevalue(folder)
    got = to_pandas(pages.diverse_slate_random(spark, data_dir))
    popular = to_pandas(movies.popular_movies(spark, data_dir))
    frequent = sorted(to_pandas(movies.frequent_genres(spark, data_dir))["genre"])
    slate_ids = duck_run(data_dir, "SELECT slate_id FROM slate_requests")["slate_id"].tolist()
    rows = []
    for s in slate_ids:
        genres = sorted(frequent, key=lambda g: (h(f"{s}:{g}"), g.encode("utf-8")))[:3]
        taken = set()
        for pos, g in enumerate(genres, start=1):
            cands = [r for r in popular.itertuples()
                     if r.genres is not None and g in r.genres.split("|") and r.title not in taken]
            if not cands:
                continue
            best = min(cands, key=lambda r: (h(f"{s}:{g}:{r.movie_id}"), r.movie_id))
            taken.add(best.title)
            rows.append((s, pos, g, best.movie_id, best.title))
    want = sorted(rows)
    have = sorted(zip(got.slate_id, got.position, got.genre, got.movie_id, got.title))
    assert have == want
    assert len(want) > 0
    per_slate = got.groupby("slate_id")["title"].agg(lambda t: len(set(t)) == len(t))
    assert per_slate.all()


def test_distinct_top_slates_take_the_next_best_title(spark, sf01):
    """Replays the rule over the drawn genres in plain Python."""
    got = to_pandas(pages.diverse_slate_top_distinct(spark, sf01))
    popular = to_pandas(movies.popular_movies(spark, sf01)).sort_values(
        ["num_ratings", "avg_rating", "movie_id"], ascending=[False, False, True])
    genres = duck_run(sf01, "SELECT DISTINCT unnest(string_split(genres, '|')) AS g FROM movie_catalog WHERE genres IS NOT NULL")["g"]
    best = {g: [(m.movie_id, m.title) for m in popular.itertuples() if m.genres is not None and g in m.genres] for g in genres}
    want = []
    for s in duck_run(sf01, "SELECT slate_id FROM slate_requests")["slate_id"]:
        taken = set()
        for pos, g in enumerate(sorted(genres, key=lambda g: (h(f"{s}:{g}"), g.encode("utf-8")))[:3], start=1):
            free = [m for m in best[g] if m[1] not in taken]
            if free:
                taken.add(free[0][1])
                want.append((s, pos, g, *free[0]))
    assert sorted(zip(got.slate_id, got.position, got.genre, got.movie_id, got.title)) == sorted(want)
