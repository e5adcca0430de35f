"""Small invented pages whose main text is marked, from which the page model learns.

Every element in an element with the attribute ``main`` is labelled as main text, unless a nearer
one has ``other``. ``T`` stands for a paragraph of text, ``t`` for a few words.
"""

PAGES = [
    """<html><head><title>t</title></head><body><header class="site-header"><h1>t</h1><nav><ul><li><a>t</a></li><li><a>t</a></li></ul></nav></header>
    <main><article main><h1>t</h1><p>T</p><p>t</p><p>T</p><h2>t</h2><p>T</p><ul><li>t</li><li>T</li></ul></article></main>
    <aside class="sidebar" other><h3>t</h3><ul><li><a>t</a></li><li><a>t</a></li></ul></aside><footer><p>t</p></footer></body></html>""",
    """<html><body><div class="cookie-notice"><p>T</p><button>t</button></div><div id="nav" class="menu"><a>t</a><a>t</a><a>t</a></div>
    <div id="content" main><h1>t</h1><div class="post-body"><p>T</p><blockquote>T</blockquote><p>T</p><p>t</p></div>
    <div class="share" other><a>t</a><a>t</a></div><div class="ad" other>T</div></div>
    <div id="comments"><h2>t</h2><div class="comment"><p>T</p></div><div class="comment"><p>t</p></div><form><label>t</label><textarea>t</textarea></form></div>
    <div id="footer"><p>t</p><ul><li><a>t</a></li></ul></div></body></html>""",
    """<html><body><nav><a>t</a><a>t</a></nav><div class="ad">t</div><article main><h1>t</h1><p>T</p><p>T</p><p>t</p><p>t</p><p>T</p></article>
    <section class="comments"><h3>t</h3><article class="comment"><p>T</p><footer>t</footer></article><article class="comment"><p>t</p></article></section>
    <footer>t</footer></body></html>""",
    """<html><body><div class="header"><div class="logo">t</div><form class="search"><label>t</label><select><option>t</option></select></form></div>
    <div class="container"><div class="article" main><h2>t</h2><p>T</p><table><tr><th>t</th><td>t</td></tr><tr><td>t</td><td>t</td></tr></table><pre>T</pre><p>T</p>
    <aside class="related" other><h4>t</h4><ul><li><a>t</a></li></ul></aside><form class="newsletter" other><p>T</p></form></div>
    <div class="sidebar"><div class="widget"><h3>t</h3><p>T</p></div><div class="promo">T</div></div></div><div class="copyright">t</div></body></html>""",
    """<html><body main><h1>t</h1><p>T</p><p>T</p><ol><li>T</li><li>t</li></ol><p>t</p></body></html>""",
    """<html><body><div role="banner">t</div><div role="navigation"><ul><li><a>t</a></li><li><a>t</a></li></ul></div>
    <div role="main" main><div><h1>t</h1><div>T</div><div>T</div><figure><figcaption>t</figcaption></figure><div>t</div></div></div>
    <div class="notice"><p>T</p></div><div role="contentinfo"><p>T</p></div></body></html>""",
    """<html><body><section class="alert banner"><p>T</p></section><main main><section><h2>t</h2><p>T</p><p>t</p></section><section><h2>t</h2><p>T</p><dl><dt>t</dt><dd>T</dd></dl></section>
    <nav class="pagination" other><a>t</a><a>t</a></nav><div class="advert sponsored" other><p>T</p></div></main><aside><p>T</p><p>t</p></aside>
    <footer class="site-footer"><div><p>T</p></div><form><p>t</p></form></footer></body></html>""",
    """<html><body><nav><ul><li><a>t</a></li><li><a>t</a></li></ul></nav><div class="ad">t</div><article main><h1>t</h1><p>t</p></article><footer>t</footer></body></html>""",
    """<html><body><nav><a>t</a></nav><article main><p>t</p></article><div class="banner">T</div><footer>T</footer></body></html>""",
    """<html><body><header>t</header><main main><h1>t</h1><p>t</p><div>t</div></main><footer>t</footer></body></html>""",
    """<html><body><div role="navigation"><a>t</a></div><main main><div><h2>t</h2><div>T</div><div>t</div></div></main></body></html>""",
    """<html><body><nav><a>t</a></nav><article main><h1>t</h1><p>t</p><p>t</p><form other><label>t</label></form></article><footer>t</footer></body></html>""",
    """<html><body><article main><h1>t</h1><p>t</p><div class="ad" other>t</div><p>t</p><aside other>t</aside><p>T</p></article></body></html>""",
    """<html><body><nav><a>t</a></nav><article main><h2>t</h2><p>t</p><form class="subscribe" other><p>t</p></form><nav other><a>t</a></nav></article></body></html>""",
    """<html><body main>T</body></html>""",
    """<html><body main><p>T</p></body></html>""",
    """<html><body main><div>T</div><div>T</div><div>t</div></body></html>""",
    """<html><body><div class="wrap"><ul class="breadcrumb"><li><a>t</a></li></ul><div class="story" main><p>T</p><p>T</p><p>T</p><h3>t</h3><p>t</p></div>
    <div class="subscribe popup"><p>T</p></div><ul class="comment-list"><li><p>T</p></li><li><p>t</p></li></ul></div></body></html>""",
    # Lists long and short, and paragraphs that are links.
    f"""<html><body><nav><ul>{12 * "<li><a>t</a></li>"}</ul></nav><article main><h1>t</h1><p>T</p><ul>{3 * "<li>t</li>"}</ul><ol>{10 * "<li>T</li>"}</ol></article><footer>t</footer></body></html>""",
    """<html><body><nav><a>t</a></nav><article main><h1>t</h1><p>T</p><p><a>T</a></p></article><aside><ul><li><a>T</a></li><li><a>T</a></li></ul></aside></body></html>""",
    """<html><body><article main><p>T</p><p><a>t</a></p><ul><li><a>t</a></li><li><a>t</a></li><li>t</li></ul></article><footer><a>t</a><a>t</a></footer></body></html>""",
    f"""<html><body><header><h1>t</h1></header><div class="recipe" main><h2>t</h2><ul>{8 * "<li>t</li>"}</ul><ol>{5 * "<li>T</li>"}</ol></div><div class="ad">T</div>
    <div class="menu"><ul>{8 * "<li>t</li>"}</ul></div></body></html>""",
    # Elements without telling names.
    """<html><body><div><div><a>t</a><a>t</a><a>t</a></div><div main><div>t</div><div>T</div><div>T</div><div>T</div></div><div><a>t</a><a>t</a></div></div></body></html>""",
    """<html><body><nav><a>t</a><a>t</a></nav><div main><div>t</div><div>T</div><div>t</div><div>T</div></div><footer>t</footer></body></html>""",
    """<html><body><header>t</header><div><div main><p>T</p><div>T</div></div></div><footer><ul><li><a>t</a></li></ul></footer></body></html>""",
    """<html><body><div><div main><div><div>T</div><div>T</div></div><div><div>T</div><div>t</div></div></div></div></body></html>""",
    f"""<html><body><div class="content" main><p>T</p><div class="ad" other><p>T</p></div><p>T</p><table>{9 * "<tr><td>t</td><td>t</td></tr>"}</table></div>
    <div class="comments">{6 * "<div><p>T</p></div>"}</div></body></html>""",
]

PARAGRAPH = "Words of a sentence that goes on for a while, as the sentences of a paragraph do, before it comes to its end. "


def labelled_pages() -> list[str]:
    """The pages with text for their placeholders."""
    return [page.replace(">T<", f">{PARAGRAPH * 2}<").replace(">t<", ">A few words<") for page in PAGES]
