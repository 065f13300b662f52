"""Generate a small random dataset with frequent ties, duplicates, nulls and dangling references.

All data is synthetic, including the email addresses and the malformed JSON lines.
"""

import json
from random import Random

from firstspin.schemas import RESPONSES
from tests.builders import at, day

# U+FF5E sorts before U+1F3B5 by code point, but after it in UTF-16.
EDGE_CASE_IDS = ["", " ", "Z", "z", "～", "\U0001f3b5"]
RELEASES = [*EDGE_CASE_IDS, *(f"r{number}" for number in range(40))]
TRACKS = [*EDGE_CASE_IDS, "r1", *(f"t{number}" for number in range(90))]
ARTISTS = [
    *EDGE_CASE_IDS,
    *(f"a{number}{suffix}" for number in range(25) for suffix in ("", "x")),
]
NAMES = [
    None,
    "",
    " ",
    "Intro",
    " intro ",
    "R&B <Live>",
    "&amp;",
    '"It\'s"',
    "a,\nb",
    "É",
    "é",
]
GENRES = ["", "pop", "Pop", "pop ", "r&b", "folk", "～", "\U0001f3b5"]
RELEASE_DATES = [
    None,
    "",
    "2023",
    "2023-12",
    "2024-02-29",
    "2023-02-29",
    "0000",
    "0001",
    " 2020",
]
TYPES = ["album"] * 4 + ["single"] * 4 + ["Album", "single ", "compilation", None]
URLS = [None, "", "https://img.example/1?a=1&b='2'", "https://img.example/2"]
POPULARITIES = [None, -1, 0, 40, 40, 41, 100, 101]
NUMBERS = [None, -1, 0, 1, 1, 2, 3, 10]
ADDRESSES = [
    None,
    "",
    " ",
    "a@b.example",
    " A@B.example ",
    "É@b.example",
    "a@b",
    "a@b..c",
    "@b.c",
]
POLL_DAYS = [2, 3, 3, 4, 6, 7]


class DataGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def some(self, factory, max_size: int):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def credits(self):
        return self.some(lambda: self.named(ARTISTS), 3)

    def named(self, ids) -> dict:
        return {"id": self.maybe(self.choice(ids)), "name": self.choice(NAMES)}

    def landing_time(self, poll_day: int):
        return at(
            poll_day + self.choice([-1, 0, 0, 0, 3]),
            self.choice([0, 6, 6.25, 6.2502, 23.99]),
        )

    def release(self) -> dict:
        return {
            **self.named(RELEASES),
            "album_type": self.choice(TYPES),
            "release_date": self.choice(RELEASE_DATES),
            "images": self.some(lambda: {"url": self.choice(URLS)}, 2),
            "artists": self.credits(),
        }

    def track(self) -> dict:
        details = {
            "track_number": self.choice(NUMBERS),
            "preview_url": self.choice(URLS),
        }
        return {**self.named(TRACKS), **details, "artists": self.credits()}

    def release_page(self) -> tuple:
        poll_day = self.choice(POLL_DAYS)
        items = self.maybe({"items": self.some(self.release, 5)})
        return (
            day(poll_day),
            self.choice([0, 0, 2, 10]),
            items,
            self.landing_time(poll_day),
        )

    def track_page(self) -> tuple:
        return self.choice(RELEASES), self.some(self.track, 5), self.landing_time(3)

    def artist_profile(self) -> tuple:
        poll_day = self.choice(POLL_DAYS)
        genres = self.some(lambda: self.choice(GENRES), 3)
        artist_id = self.choice(ARTISTS)
        popularity = self.choice(POPULARITIES)
        return day(poll_day), artist_id, popularity, genres, self.landing_time(poll_day)

    def with_repeats(self, factory, count: int) -> list:
        rows = [factory() for _ in range(count)]
        return rows + self.sample(rows, count // 5)

    def line(self, line_id: int) -> tuple:
        response_spec = self.choice(RESPONSES)
        *values, landed_at = getattr(self, response_spec.kind)()
        document = dict(zip(response_spec.schema.names, values))
        if self.random() < 0.3:
            field = self.choice([*document, "error", "Error", "extra"])
            document[field] = self.choice(
                [None, 1, 1.5, "2024-1-3", True, [[1]], {"x": {"y": []}}]
            )
        body = json.dumps(document, default=str, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.15:
            body = self.choice(
                [None, "", " \t", "[]", "7", body[:-1], body + body, f"[{body}]"]
            )
        kind = (
            response_spec.kind if self.random() < 0.95 else response_spec.kind.title()
        )
        return line_id, kind, body, landed_at

    def stored_track(self, track_id: str) -> tuple:
        name = self.choice(NAMES)
        preview_url = self.choice(URLS)
        details = self.choice(NUMBERS), self.choice(RELEASE_DATES), self.choice(URLS)
        return (
            track_id,
            self.choice([None, self.stored_day()]),
            name,
            preview_url,
            *details,
        )

    def stored_album(self, album_id: str) -> tuple:
        details = self.choice(NAMES), self.choice(RELEASE_DATES), self.choice(URLS)
        return album_id, self.stored_day(), *details

    def archive_credit(self, credit_id: int) -> tuple:
        _, name, genres, _ = self.imported_artist(credit_id)
        return (
            credit_id,
            f"old{self.randrange(25)}",
            self.choice([*ARTISTS, *"xyz"]),
            name,
            genres,
        )

    def imported_artist(self, import_id: int) -> tuple:
        genres = self.some(lambda: self.choice(GENRES), 3)
        return (
            import_id,
            self.choice(NAMES),
            genres,
            self.some(lambda: self.choice(ARTISTS), 4),
        )

    def stored_day(self):
        return day(self.choice([-20, -6, -5, 1, 3, 3, 4]))

    def most_of(self, ids: list) -> list:
        return self.sample(ids, len(ids) * 2 // 3)

    def links(self, left_ids: list, right_ids: list, count: int) -> list[tuple]:
        return sorted(
            {(self.choice(left_ids), self.choice(right_ids)) for _ in range(count)}
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = DataGenerator(seed)
    album_tracks = generator.links(RELEASES, TRACKS, 300)
    return {
        "release_pages": generator.with_repeats(generator.release_page, 70)
        + [(day(5), 0, None, at(5))],
        "track_pages": generator.with_repeats(generator.track_page, 60),
        "artist_profiles": generator.with_repeats(generator.artist_profile, 500),
        "landed_lines": [generator.line(line_id) for line_id in range(400)],
        "albums": [
            generator.stored_album(album_id) for album_id in generator.most_of(RELEASES)
        ],
        "tracks": [
            generator.stored_track(track_id) for track_id in generator.most_of(TRACKS)
        ],
        "artists": [
            (artist_id, generator.choice(NAMES), generator.choice(POPULARITIES))
            for artist_id in generator.most_of(ARTISTS)
        ],
        "artist_genre": generator.links(ARTISTS[::3], GENRES, 45),
        "album_artist": generator.links(RELEASES, ARTISTS[:5], 60),
        "album_track": [(*link, generator.choice(NUMBERS)) for link in album_tracks],
        "track_artist": generator.links(TRACKS, ARTISTS, 130),
        "recipients": [
            (generator.choice(ADDRESSES), generator.choice(NAMES)) for _ in range(25)
        ],
        "imported_artists": [
            generator.imported_artist(import_id) for import_id in range(30)
        ],
        "archive_credits": [
            generator.archive_credit(credit_id) for credit_id in range(60)
        ],
    }


def generate_community_tables(seed: int) -> dict[str, list[tuple]]:
    """Extend the edge-case tables with a hub and artist communities of similar genre and popularity."""
    generator = DataGenerator(seed)
    tables = generate_edge_case_tables(seed)
    for community_id in range(40):
        community = [f"circle{community_id}-{suffix}" for suffix in "012abcdefg"]
        base_popularity = generator.randint(10, 90)
        for artist_id in community:
            popularity = generator.maybe(base_popularity + generator.randint(-8, 8))
            tables["artists"].append((artist_id, generator.choice(NAMES), popularity))
            genres = [f"style {community_id % 16}", f"sound {community_id}"][
                : generator.randint(0, 3)
            ]
            tables["artist_genre"] += [(artist_id, genre) for genre in genres]
        track_credits = [generator.sample(community, 3) for _ in range(14)] + [
            ["hub", community[-1]]
        ]
        tables["track_artist"] += [
            (f"song{community_id}-{index}", artist_id)
            for index, artist_ids in enumerate(track_credits)
            for artist_id in artist_ids
        ]
    tables["artists"].append(("hub", None, 100))
    return tables
