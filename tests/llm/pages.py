"""Hand-written synthetic HTML test pages. The expected main text is marked with [[ and ]]."""

import re

_LEAD_HTML = (
    "<h1>[[Harbour bridge to reopen in May]]</h1>"
    "<p>[[The old harbour bridge will carry traffic again in May, the council said on Monday.]]</p>"
)
_MIDDLE_PARAGRAPH_HTML = "<p>[[Engineers replaced four hundred bolts and most of the deck during the winter.]]</p>"
_LAST_PARAGRAPH_HTML = "<p>[[Cyclists will get a lane of their own.]]</p>"
_COMMENTS_HTML = (
    "<div><b>Sam</b><p>About time, I have been taking the ferry for two years now.</p></div>"
    "<div><b>Kim</b><p>Who is paying for all of this?</p></div>"
)
_LINKS_HTML = '<ul><li><a href="/a">Ferry fares rise</a><li><a href="/b">New tram line planned</a></ul>'

_ARTICLE_BODIES = {
    "related work": f'<section id="related-work"><h2>[[Related work]]</h2>{_MIDDLE_PARAGRAPH_HTML}</section>',
    "shareholders": f'<section id="shareholders"><h2>[[Owners]]</h2>{_MIDDLE_PARAGRAPH_HTML}</section>{_LAST_PARAGRAPH_HTML}',
    "social impact": f'<h2 id="social-impact">[[Social impact]]</h2>{_MIDDLE_PARAGRAPH_HTML}',
    "correspondence": f'{_MIDDLE_PARAGRAPH_HTML}<p class="correspondence">[[Write to the harbour office.]]</p>',
    "inline advert": f'<span class="advert">Buy two tyres and get two free</span>{_MIDDLE_PARAGRAPH_HTML}',
    "inserted advert": f'<ins class="ads">Cheap flights to the sun, book today.</ins>{_MIDDLE_PARAGRAPH_HTML}',
    "discussion": f'{_MIDDLE_PARAGRAPH_HTML}<section class="discussion"><h2>3 comments</h2>{_COMMENTS_HTML}</section>',
    "German comments": f'{_MIDDLE_PARAGRAPH_HTML}<div id="kommentare">{_COMMENTS_HTML}</div>',
    "related posts": f'{_MIDDLE_PARAGRAPH_HTML}<div class="related-posts"><h3>Related</h3>{_LINKS_HTML}</div>',
    "comment list": f'{_MIDDLE_PARAGRAPH_HTML}<div class="commentlist">{_COMMENTS_HTML}</div>',
    "styled paragraph": f'<p><span class="dropcap">[[Work began last autumn.]]</span></p>{_LAST_PARAGRAPH_HTML}',
    "commentary": f'<div class="commentary">{_MIDDLE_PARAGRAPH_HTML}</div>{_LAST_PARAGRAPH_HTML}',
    "share price": f'<section id="share-price"><h2>[[Share price]]</h2>{_MIDDLE_PARAGRAPH_HTML}</section>',
    "cookie recipe": f'<h3 id="cookies">[[Cookies]]</h3>{_MIDDLE_PARAGRAPH_HTML}',
    "side effects": f'<div id="side-effects"><h3>[[What may go wrong]]</h3>{_MIDDLE_PARAGRAPH_HTML}</div>{_LAST_PARAGRAPH_HTML}',
    "promotion": f'<section class="promotion-race">{_MIDDLE_PARAGRAPH_HTML}</section>{_LAST_PARAGRAPH_HTML}',
    "navigation at sea": f'<h2><span id="Navigation_at_sea">[[At sea]]</span></h2>{_MIDDLE_PARAGRAPH_HTML}',
    "French comments": f'{_MIDDLE_PARAGRAPH_HTML}<div class="bloc"><h3>12 commentaires</h3>{_COMMENTS_HTML}</div>',
    "Spanish comments": f'{_MIDDLE_PARAGRAPH_HTML}<section class="comentarios">{_COMMENTS_HTML}</section>',
    "feedback": f'{_MIDDLE_PARAGRAPH_HTML}<div class="feedback"><h4>Comments (2)</h4>{_COMMENTS_HTML}</div>',
    "linked advert": f'<a class="sponsored" href="/x"><div>Win a car this weekend</div></a>{_MIDDLE_PARAGRAPH_HTML}',
    "labelled advert": f"<div><small>Advertisement</small><p>Try our new coffee.</p></div>{_MIDDLE_PARAGRAPH_HTML}",
    "newsletter": f'<div class="newsletter-cta"><p>Get our news every morning.</p></div>{_MIDDLE_PARAGRAPH_HTML}',
    "quotation": f"<blockquote>[[It was now or never.]]</blockquote><ol><li>[[Bolts]]</ol>{_LAST_PARAGRAPH_HTML}",
}
_PAGE_TEMPLATES = {
    "tags": f"<nav>{_LINKS_HTML}</nav><article>{{}}</article><footer>&copy; Harbour Post</footer>",
    "names": f'<div id="menu">{_LINKS_HTML}</div><div class="post">{{}}</div><p id="footer">Imprint',
}


def _parse_annotated_page(html):
    return re.sub(r"\[\[|]]", "", html), "\n\n".join(re.findall(r"\[\[(.*?)]]", html))


PAGES = {
    f"{name} by {style}": _parse_annotated_page(template.format(_LEAD_HTML + body))
    for name, body in _ARTICLE_BODIES.items()
    for style, template in _PAGE_TEMPLATES.items()
}
