"""Made-up texts for the tests."""


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = "changed" + str(rng.random())[2:6]
    return " ".join(words)
