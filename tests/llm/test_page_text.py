from pyspark.sql import functions as F

from widelog.llm.page_text import main_text, page_text

LONG = "The old bridge was closed in the spring and it was not to be used by anyone for the rest of the year."


def test_declared_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <nav><ul><li><a href="/">Home</a></li></ul></nav><!-- x --><div class="ad-box">Buy it now.</div><div>Site notice of this page.</div>
    <article><h1>Bridge &amp; river</h1><p><b>Short.<br><p>{LONG}</p><p>No  one
    crossed&nbsp;it.</p><div class="share">Share</div><p><a href="/x">Linked words here</a></p><section id="comments"><p>{LONG}</p></section></article>
    <aside>More</aside><footer>&copy; us</footer></body>"""
    assert main_text(page) == f"Bridge & river\nShort.\n{LONG}\nNo one crossed it.\nLinked words here"
    assert main_text("<article><p>One &lt;word&gt;</p></article><p>two</p>") == "One <word>"


def test_undeclared_article_takes_labels_from_neighbours():
    links = "".join(f"<li><a href='/{i}'>Topic number {i}</a></li>" for i in range(5))
    page = f"<body><ul>{links}</ul><p>menu end</p><p>x</p><h2>Title</h2><p>{LONG}</p><p>Short one.</p><p>{LONG}</p><form><p>Name</p></form>"
    assert main_text(page) == f"x\nTitle\n{LONG}\nShort one.\n{LONG}"
    assert main_text("plain words") == ""


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<article><p>" + LONG + "<p>x</article>"), (4, "</p></div><<a <p"), (5, "<article>" + f"<p><b>{LONG}" * 3000)]
    out = {r.i: r.t for r in spark.createDataFrame(rows, "i int, html string").select("i", page_text(F.col("html")).alias("t")).collect()}
    assert (out[1], out[2], out[3]) == ("", "", LONG + "\nx")
    assert out[5].count("\n") == 2999


def test_classes_around_the_article():
    assert main_text(f'<div class="content has-sidebar"><article class="post category-social"><p>{LONG}</p></article></div>') == LONG
    assert main_text(f'<div class="widget"><main class="social"><p>{LONG}</p></main></div>') == LONG
    assert main_text(f'<div class="has-sidebar"><p>{LONG}</p></div><div class="related-posts"><p>{LONG}</p></div>') == LONG
    assert main_text(f'<article><p>{LONG}</p></article><div id="comments"><article><p>{LONG}</p></article></div>') == LONG


def test_link_lists_in_a_declared_article():
    links = "".join(f"<li><a href='/{i}'>Topic number {i}</a></li>" for i in range(5))
    page = f"<main><ul>{links}</ul><h1>Title</h1><p>Short one.</p><p>{LONG}</p><p><a href='/x'>One link</a></p><p>{LONG}</p><h2>Related</h2><ul>{links}</ul></main>"
    assert main_text(page) == f"Title\nShort one.\n{LONG}\nOne link\n{LONG}"


def test_open_tags_end_with_the_next():
    assert main_text(f'<article><p class="promo">Buy it now<p>{LONG}<ul><li class="ad">Cheap<li>One item</ul></article>') == f"{LONG}\nOne item"
    assert main_text(f'<article><table><tr><td class="ads">Buy<td>Cell<tr><td><p>{LONG}</table><p>End') == f"Cell\n{LONG}\nEnd"


def test_regions_with_hyphenated_classes():
    for name in ("comments-section", "post-comments", "user-comments", "sidebar-left"):
        assert main_text(f'<main><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></main>') == LONG
    assert main_text(f'<main><div class="no-sidebar with-comments"><p>{LONG}</p></div></main>') == LONG


def test_languages_without_stop_words_or_blanks():
    polish = "Stary most zamknięto wiosną i nikt nie mógł z niego korzystać aż do końca roku, choć wielu mieszkańców prosiło miasto."
    chinese = "这座老桥在春天关闭了，直到年底都没有人可以使用它，虽然许多居民请求城市重新开放这座桥梁。"
    menu = "".join(f"<li><a href='/{i}'>Strona {i}</a></li>" for i in range(5))
    for text in (polish, chinese):
        assert main_text(f"<body><ul>{menu}</ul><div><p>{text}</p><p>{text}</p></div></body>") == f"{text}\n{text}"


def test_title_in_the_header_of_an_article():
    assert main_text(f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By us</p></header><p>{LONG}</p></article>") == f"Title\n{LONG}"
