"""Labelled example pages for training the main-text model.

All pages are made up: random syllables in common page layouts.  Every part of a layout is written
with its label, so the examples cover menus, adverts, sidebars, notices, forms, comments and footers
around and inside articles of different markup.  A third of the pages are built from plain `div`s
with generated class names, where only the text itself tells an article from the rest.
"""

from __future__ import annotations

import random

MARK = "data-main"


def example_pages(n: int = 240, seed: int = 5) -> list[str]:
    """`n` pages in which every element with main text of its own carries the attribute `data-main`."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice(["la", "ren", "to", "mi", "sor", "eth", "an", "gu"]) for _ in range(rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high)))
        return text.capitalize()

    def sentences(low: int = 1, high: int = 5) -> str:
        return " ".join(words(4, 18) + "." for _ in range(rng.randint(low, high)))

    def links(n_links: int) -> str:
        return "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(n_links))

    def block(tag: str, names: list[str], inner: str) -> str:
        name = rng.choice(names)
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def plain_page() -> str:
        """Nothing but `div`s, their class names generated."""
        names = ["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(6)) for _ in range(5)]
        div = lambda i, inner, mark="": f'<div class="{names[i]}"{mark}>{inner}</div>'
        menu = lambda n: rng.choice([lambda: div(0, "".join(f'<a href="/{i}">{words(1, 2)}</a> ' for i in range(n))),
                                     lambda: div(0, "".join(div(4, f'<a href="/{i}">{words(1, 3)}</a>') for i in range(n))),
                                     lambda: div(0, f"<ul>{links(n)}</ul>")])()
        text = [rng.choice([f"<h1 {MARK}>{words(2, 9)}</h1>", div(1, words(2, 9), f" {MARK}")])]
        for _ in range(rng.choice([1, 2, 2, 3, rng.randint(4, 12)])):
            text.append(div(2, sentences(), f" {MARK}"))
            if rng.random() < 0.15:
                text.append(linked_list())
        foot = div(3, rng.choice([f"&copy; {words(1, 3)}", f"&copy; {words(1, 3)}. {sentences(1, 2)}", f"{words(1, 3)}. All rights reserved."]))
        inner = "".join(text)
        return rng.choice(["", menu(rng.randint(3, 8)), menu(rng.randint(3, 8))]) + rng.choice([inner, div(4, inner)]) + rng.choice(["", menu(4)]) + rng.choice(["", foot])

    def linked_list() -> str:
        """A list inside an article whose items are links, as in a list of sources."""
        return "<ul>" + "".join(f'<li {MARK}><a href="/{i}">{words(1, 8)}</a></li>' for i in range(rng.randint(2, 5))) + "</ul>"

    def body() -> str:
        parts = [f"<h1 {MARK}>{words(2, 9)}</h1>"]
        short = rng.random() < 0.1
        for _ in range(rng.randint(30, 90) if short else rng.randint(1, 9)):
            if short:
                parts.append(f"<p {MARK}>{words(1, 3)}.</p>")
                continue
            kind = rng.random()
            if kind < 0.7:
                parts.append(f"<p {MARK}>{rng.choice(['', '<b>' + words(1, 4) + '</b> '])}{sentences()}</p>")
            elif kind < 0.76:
                parts.append(f"<h2 {MARK}>{words(1, 6)}</h2>")
            elif kind < 0.82:
                parts.append("<ul>" + "".join(f"<li {MARK}>{words(2, 12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.84:
                parts.append(linked_list())
            elif kind < 0.87:
                parts.append(f"<blockquote><p {MARK}>{sentences()}</p></blockquote>")
            elif kind < 0.9:
                parts.append(f"<p {MARK}>{words(1, 3)}.</p>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td {MARK}>{words(1, 4)}</td><td {MARK}>{words(1, 4)}</td></tr></table>")
            else:
                parts.append(aside())
        return "".join(parts)

    def aside() -> str:
        return rng.choice([
            lambda: block("div", ["ad", "advert", "ad-slot", "sponsored", "promo", "banner"], rng.choice([words(2, 12) + ".", f"<p>{sentences()}</p>"])),
            lambda: block("aside", ["sidebar", "related", "widget"], f"<h3>{words(1, 3)}</h3><ul>{links(4)}</ul>"),
            lambda: f"<aside><p>{sentences(1, 3)}</p></aside>",
            lambda: block("div", ["sidebar", "related-posts", "widget"], f"<p>{sentences(1, 3)}</p><ul>{links(3)}</ul>"),
            lambda: block("div", ["cookie-notice", "notice", "cookie", "consent", "alert", "gdpr"], f"<p>{sentences(1, 2)}</p><button>{words(1, 2)}</button>"),
            lambda: block("form", ["search", "newsletter", "subscribe", "login"], f"<label>{words(1, 4)}</label><input><p>{sentences(1, 1)}</p><button>{words(1, 1)}</button>"),
            lambda: block("div", ["share", "social", "breadcrumb", "tags", "pagination"], links(4))])()

    def comments() -> str:
        one = lambda: block("div", ["comment", "comment-body", "reply"], f"<p>{sentences(1, 4)}</p>")
        return block(rng.choice(["section", "div", "ol"]), ["comments", "comment-list", "discussion", "responses"],
                     f"<h3>{words(1, 2)}</h3>" + "".join(one() for _ in range(rng.randint(1, 5))))

    pages = []
    for i in range(n):
        if i % 3 == 2:
            pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{plain_page()}</body></html>")
            continue
        top = [rng.choice([f"<nav><ul>{links(6)}</ul></nav>", block("div", ["menu", "nav", "navbar", "navigation"], f"<ul>{links(5)}</ul>"),
                           f"<header><p>{words(1, 5)}</p><ul>{links(4)}</ul></header>", block("div", ["header", "masthead", "topbar"], words(1, 8))])]
        top += [aside() for _ in range(rng.randint(0, 2))]
        text = body()
        inside = rng.random() < 0.3
        if inside:
            text += comments()
        main = rng.choice([f"<article>{text}</article>", f"<main><article>{text}</article></main>", f"<main>{text}</main>",
                           block("div", ["content", "post", "entry-content", "article-body", "story", "main"], text)])
        end = [aside() for _ in range(rng.randint(0, 2))] + ([comments()] if not inside and rng.random() < 0.3 else [])
        foot = rng.choice([f"<footer>&copy; {words(1, 3)} &middot; {sentences(1, 3)}</footer>", f"<footer><p>{sentences(1, 2)}</p><ul>{links(3)}</ul></footer>",
                           block("div", ["footer", "copyright", "legal"], f"<p>{sentences(1, 3)}</p>")])
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{''.join(top)}{main}{''.join(end)}{foot}</body></html>")
    return pages
