"""Small test tables covering the edge cases that the jobs must handle.

All ids, titles and malformed lines are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

MAX_ID = 2**63 - 1
GUEST_USER_IDS = (42, 43)
POPULAR_MOVIE_IDS = (7, 11, 13)
MOVIE_IDS = (*range(1, 91), -MAX_ID, MAX_ID)
USER_IDS = (*range(100, 260), -MAX_ID, MAX_ID)
FEED_START = datetime(2025, 1, 1, tzinfo=UTC)

MALFORMED_RATING_LINES = (
    "",
    "user\tmovie\trating",
    "1,2,3",
    "1\t2",
    "1\t2\t",
    "-1\t2\t3",
    f"{10**18}\t2\t3",
    "1\t2\tNaN",
    "1\t2\t3,5",
    "1\t2\t4.",
    "1\t2\t5.5",
    "١\t2\t3",
)
EDGE_CASE_PERSONAL_LINES = (
    "",
    "id,title,rating",
    "3",
    "4;Saved With Semicolons;5",
    "5,4",
    "6,Harbour, The (1999)",
    "8,Off the Scale,6",
    "9,A Word For A Rating,good",
    ' 010 , "Padded, Quoted" , 4.50\r',
    "12,,",
    "999,Not In The Catalogue,",
)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all nine tables."""
    rng = random.Random(1)
    ratings = _generate_ratings(rng)
    rng.shuffle(ratings)
    split_index = len(ratings) // 5
    return {
        "ratings": ratings,
        "train_ratings": ratings[split_index:],
        "test_ratings": ratings[: split_index + 150]
        + [(900, 7, 4.0), (100, 900, 2.0), (901, 901, 3.0)],
        "rating_lines": _generate_rating_lines(ratings, rng),
        "rating_files": [
            (0, "a.tsv", 300),
            (1, "b.tsv", 299),
            (2, "c.tsv", 301),
            (3, "d.tsv"),
        ]
        + [(90, "never-came.tsv", 5), (91, "empty.tsv", 0)],
        "personal_lines": _generate_personal_lines(rng),
        "movies": [
            (movie, f"Film {movie % 50}" if movie % 9 else None)
            for movie in MOVIE_IDS[2:]
        ]
        + [(95, "Never Rated")],
        "rating_events": _generate_events(ratings, rng),
        "target_users": [
            (user,) for user in (42, 100, 100, 300, 320, 340, 404, MAX_ID)
        ],
    }


def make_patterned_tables() -> dict[str, list[tuple]]:
    """Generate a train/test split with learnable user and movie biases and one latent factor."""
    rng = random.Random(4)
    user_params, movie_params = (
        {key: (rng.gauss(0, 0.6), rng.gauss(0, 0.8)) for key in keys}
        for keys in (USER_IDS, MOVIE_IDS)
    )

    def sample_rating(user: int, movie: int) -> float:
        (user_bias, user_factor), (movie_bias, movie_factor) = (
            user_params[user],
            movie_params[movie],
        )
        score = (
            3.4
            + user_bias
            + movie_bias
            + user_factor * movie_factor
            + rng.gauss(0, 0.3)
        )
        return float(min(max(round(score), 1), 5))

    pairs = [
        (user, movie) for user in USER_IDS for movie in rng.choices(MOVIE_IDS, k=25)
    ]
    rows = [(*pair, sample_rating(*pair)) for pair in pairs]
    rng.shuffle(rows)
    invalid_rows = [
        (None, 7, 4.0),
        (100, None, 4.0),
        (900, 1, float("nan")),
        (101, 900, 9.0),
    ]
    cold_start_rows = [(900, 7, 4.0), (100, 900, 2.0), (901, 901, 3.0)]
    return {
        "ratings": rows + invalid_rows,
        "train_ratings": rows[800:] + invalid_rows,
        "test_ratings": rows[:800] + invalid_rows + cold_start_rows,
    }


def make_clustered_tables() -> dict[str, list[tuple]]:
    """Generate four clusters of 120 users, each rating 10 of their cluster's 24 movies.

    Ids are random, so they do not reveal cluster membership.
    """
    rng = random.Random(8)
    users = rng.sample(range(10**6), 480)
    movies = rng.sample(range(10**6), 96)
    rows = [
        (user, movie, rng.randint(2, 10) / 2)
        for i, user in enumerate(users)
        for movie in rng.sample(movies[i % 4 :: 4], 10)
    ]
    rng.shuffle(rows)
    return {
        "ratings": rows,
        "train_ratings": rows[500:],
        "test_ratings": rows[:520],
        "movies": [(movie, "Film") for movie in movies],
        "target_users": [row[:1] for row in rows[:3]],
    }


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def sample_rating() -> float:
        return rng.choice((1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0))

    rows = [
        (guest, movie, sample_rating())
        for guest in GUEST_USER_IDS
        for movie in rng.choices(MOVIE_IDS, k=150)
    ]
    for user in USER_IDS:
        popular_movies = [movie for movie in POPULAR_MOVIE_IDS if rng.random() < 0.8]
        other_movies = rng.sample(MOVIE_IDS[:70] + MOVIE_IDS[-2:], rng.randint(1, 6))
        rows += [
            (user, movie, sample_rating()) for movie in popular_movies + other_movies
        ]
    constant_rating_by_user = {300: 5.0, 301: 1.0, 302: 3.3}
    for user, constant_rating in constant_rating_by_user.items():
        rows += [(user, movie, constant_rating) for movie in range(1, 13)]
    rows += [
        (user, movie, sample_rating())
        for user in range(320, 335)
        for movie in POPULAR_MOVIE_IDS
    ]
    guest_only_overlaps = zip(range(340, 345), range(71, 91, 4))
    rows += [
        (user, start + offset, sample_rating())
        for user, start in guest_only_overlaps
        for offset in range(4)
    ]
    rows += [(350, 500, 2.0), (350, 501, 5.0)]
    rows += [(360, movie, rating) for user, movie, rating in rows if user == 100]
    rows += [(None, 7, 4.0), (100, None, 4.0)]
    rows += [(101, 1, None), (101, 2, float("nan")), (101, 3, 0.5)]
    timestamped_rows = [
        (*row, FEED_START - timedelta(hours=rng.randint(1, 12_000))) for row in rows
    ]
    return timestamped_rows + timestamped_rows[:20] + rows[200:210]


def _generate_rating_lines(ratings: list[tuple], rng: random.Random) -> list[tuple]:
    templates = (
        "{}\t{}\t{}\t1700000000",
        " {} \t00{}\t{}0\r",
        "{}\t{}\t{}\tno time\ta comment",
    )
    lines = [rng.choice(templates).format(*row) for row in ratings] + list(
        MALFORMED_RATING_LINES
    )
    folders = ("train", "train", "train", "train", "test", "test", "Train")
    return [(i, i // 300, rng.choice(folders), line) for i, line in enumerate(lines)]


def _generate_personal_lines(rng: random.Random) -> list[tuple]:
    rated_fraction_by_owner = {
        100: 0.3,
        42: 0.1,
        500: 0.8,
        501: 0.3,
        502: 0.0,
        503: 1.0,
    }
    lines = [(501, line) for line in EDGE_CASE_PERSONAL_LINES]
    for owner, rated_fraction in rated_fraction_by_owner.items():
        for i, movie in enumerate(rng.choices(range(1, 97), k=45)):
            rating = rng.randint(1, 5) if rng.random() < rated_fraction else ""
            lines.append((owner, f"{movie},Film {movie}, Take {i},{rating}"))
    return [(i, *line) for i, line in enumerate(lines)]


def _generate_events(ratings: list[tuple], rng: random.Random) -> list[tuple]:
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 24, 24.5, -1, 9_000)]
    events, arrival_time = [], FEED_START
    for event_id in range(400):
        arrival_time += timedelta(minutes=rng.choice((0, 10, 30, 31, 200)))
        user, movie = rng.choice(ratings[:60])[:2]
        if rng.random() < 0.5:
            user = rng.choice((600, 600, 601, 601, 602, 42))
            movie = rng.choice(MOVIE_IDS[:40])
        rating = rng.choice((1.0, 2.5, 3.3, 4.0, 5.0, 5.0, None, 7.0))
        rated_at = None if rng.random() < 0.1 else arrival_time - rng.choice(delays)
        events.append(
            (event_id, user, movie, rating, rng.random() < 0.15, rated_at, arrival_time)
        )
    return events + events[::9]
