from __future__ import annotations

import random
import string

from cropspark.llm import secret_findings, secret_scan


def test_secrets_of_forms_not_learned_are_found(spark):
    rnd = random.Random(2)
    some = lambda letters, n: "".join(rnd.choices(letters, k=n))
    # Made-up credentials in forms that neither the examples nor the learned documents have.
    common = lambda: f'token = "{some("0123456789abcdef", 40)}"'
    secrets = (
        lambda: f"SECRET_KEY={some('0123456789ABCDEF', 64)}",
        lambda: f'{{"pwd": "{some(string.ascii_letters + string.digits + "!#$%*,;", 12)}"}}',
        lambda: f"auth_token: {some(string.ascii_lowercase, 18)}",
        lambda: f"<credential>{some(string.ascii_uppercase + string.digits, 20)}</credential>",
    )
    others = (
        lambda: f"id {some('0123456789abcdef', 8)}-{some('123456789abc', 4)}-4aaa-8bbb-{some('0123456789ab', 12)}",
        lambda: f"account {some('0123456789', 22)}",
        lambda: f"https://www.example.org/articles/news-{some('0123456789', 5)}/read-more",
    )
    candidates = lambda rows: secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    model = secret_findings.forest(spark, candidates([(i, f"Some text, {common()} too.") for i in range(200)]))
    forms = [(form, secret) for group, secret in ((secrets, True), (others, False)) for form in group]
    rows = [(100 * k + i, f"Some text, {form()} too.") for k, (form, _) in enumerate(forms) for i in range(10)]
    found = {r.doc_id: r.is_secret for r in secret_scan.judge(candidates(rows), model).collect()}
    for k, (_, secret) in enumerate(forms):
        got = [found.get(100 * k + i, False) for i in range(10)]
        assert sum(x == secret for x in got) >= 9, (k, got)
