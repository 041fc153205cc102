"""A small synthetic dataset of labelled URLs, for users without labelled data of their own."""

import random

# Keywords in the hostnames and paths of gambling, pharmacy, adult, fraud and piracy sites.
_BLOCKED_TOPICS = (
    "casino poker bets betting slots jackpot roulette bingo lottery gambling",
    "pills viagra cialis meds steroids noprescription pharma dietpills",
    "xxx porn adult escort nude sexcams erotic hookup",
    "payday loans getrich giveaway prize replica fastcash phishing",
    "warez crack keygen torrent serialz nulled",
)
# Promotional words used by those sites.
_SPAM_WORDS = "free cheap best buy hot win bonus discount instant online".split()
# Words in the hostnames and paths of benign sites.
_BENIGN_WORDS = """news daily times journal science research university library museum history travel garden kitchen recipes
weather football health clinic school city council software docs forum wiki music books photo nature market freedom
alphabet essex analysis between hills""".split()
# URL prefixes and suffixes shared by both classes.
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "en.")
_DOMAINS = "com org net info io de fr co.uk example example.com example.org example.net".split()
_PATH_PREFIXES = ("", "", "/en", "/de", "/es", "/fr", "/p", "/2021/05", "/category")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_labelled_urls(count: int = 4000) -> list[tuple[str, bool]]:
    """Generate `(url, blocked)` pairs, a third of them blocked. The classes differ only in host or path keywords."""
    rng = random.Random(0)

    def make_benign_slug() -> str:
        random_word = "".join(
            rng.choices("aabcdeeefghhiiklmnnooprrssttuvw", k=rng.randint(4, 9))
        )
        words = rng.sample(_BENIGN_WORDS, rng.randint(1, 2)) + rng.sample(
            _SPAM_WORDS, rng.random() < 0.1
        )
        return random_word if rng.random() < 0.4 else rng.choice(["", "-"]).join(words)

    def make_blocked_slug() -> str:
        topic_words = rng.choice(_BLOCKED_TOPICS).split()
        words = [
            rng.choice(topic_words),
            rng.choice([rng.choice(_SPAM_WORDS), make_benign_slug(), ""]),
        ]
        return rng.choice(["", "-"]).join(filter(None, rng.sample(words, 2)))

    def make_url(is_blocked: bool) -> str:
        in_host, in_path = (
            rng.choice([(1, 0), (1, 0), (1, 1), (0, 1)]) if is_blocked else (0, 0)
        )
        host = f"{rng.choice(_SUBDOMAINS)}{make_blocked_slug() if in_host else make_benign_slug()}.{rng.choice(_DOMAINS)}"
        page = (
            make_blocked_slug()
            if in_path
            else rng.choice(
                [make_benign_slug(), rng.randrange(10 ** rng.randint(1, 6))]
            )
        )
        return f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}{rng.choice(_PATH_SUFFIXES)}"

    return [(make_url(i % 3 == 0), i % 3 == 0) for i in range(count)]
