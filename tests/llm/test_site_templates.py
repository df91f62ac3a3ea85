"""What a site repeats goes by its recurrence alone; made-up pages without any telling tag or class."""

from stockroom.llm import html_text


def texts(spark, pages):
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    return {r["page_id"]: r["text"] for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_site_without_telling_tags_is_cleaned(spark):
    page = ("<body><div>Home | About us</div><div><h2>Title {0}</h2><p>A long enough text about matter {0}, told in full.</p>"
            "<p>It goes on with part {0}.</p></div><div><span>All rights reserved</span></div></body>")
    found = texts(spark, [page.format(i) for i in range(12)])
    assert found == {i: f"Title {i}\n\nA long enough text about matter {i}, told in full.\n\nIt goes on with part {i}." for i in range(12)}


def test_repeated_box_inside_articles_goes_but_shared_paragraphs_stay(spark):
    page = ("<body><article><h1>Number {0}</h1><p>Some words on subject {0} that nobody else has.</p><div>Sign up now</div>"
            "<h2>Sources</h2><p>See the archive.</p></article></body>")
    found = texts(spark, [page.format(i) for i in range(12)])
    assert found[3] == "Number 3\n\nSome words on subject 3 that nobody else has.\n\nSources\n\nSee the archive."


def test_copies_of_a_page_are_no_template(spark):
    copied = "<body><div>One text</div><div>in two boxes</div></body>"
    other = "<body><article><div>Body of the story</div><p>and its end</p></article><p>{0}</p></body>"
    found = texts(spark, [copied] * 5 + [other.format(i) for i in range(5)])
    assert all(found[i] == "One text\n\nin two boxes" for i in range(5))
    assert all(found[i].startswith("Body of the story\n\nand its end") for i in range(5, 10))


def test_part_of_a_name_never_empties_a_page(spark):
    found = texts(spark, ['<body><div id="social-history"><p>The whole text.</p></div></body>',
                          '<body><div id="social-links">Follow</div><p>The whole text of the page.</p></body>',
                          '<body><div class="comments"><p>A very long reply to the text above it.</p></div><p>Text.</p></body>'])
    assert found == {0: "The whole text.", 1: "The whole text of the page.", 2: "Text."}
