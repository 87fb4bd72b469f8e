"""What each marketplace page kind yields, as replaceable data.

Selectors follow the markup of the marketplaces' pages; generated class
names change over time, so they live here and nowhere else.  Every field is
raw text, a list of texts or a count; the plans type them with native
expressions.
"""

from __future__ import annotations

from shelfwise.operators.extract import Field, PageSpec

AMAZON_DETAILS_TABLE = "table#productDetails_detailBullets_sections1"

# The four variation blocks whose option counts multiply into the variant count.
AMAZON_VARIATION_BLOCKS = {
    "size": "#variation_size_name",
    "color": "#variation_color_name",
    "style": "#variation_style_name",
    "package": "#variation_item_package_quantity, #variation_item_package_quantity_name",
}


def _variation_fields() -> tuple:
    fields = []
    for name, block in AMAZON_VARIATION_BLOCKS.items():
        for item in ("li", "option"):
            fields.append(Field(f"{name}_{item}s", item, "count", within=block))
    return tuple(fields)


AMAZON_DETAIL = PageSpec(
    fields=(
        Field("has_title", "#productTitle", "exists"),
        Field("has_price_block", "#corePrice_feature_div", "exists"),
        Field("title_text", "#productTitle", "node"),
        Field("price_raw", "#corePrice_feature_div>div>div>span>span", "deep"),
        Field("image_url", "img#landingImage", "attr", "src"),
        Field("bought_raw", "span#social-proofing-faceout-title-tk_bought span", "text"),
        Field("reviews_raw", "#acrCustomerReviewText", "node"),
        Field("rating_raw", 'span[data-hook="rating-out-of-text"]', "node"),
        Field("brand_raw", "#bylineInfo", "deep"),
        Field("rank_raw", f"{AMAZON_DETAILS_TABLE} tr>td>span>span", "node"),
        Field("date_cells", f"{AMAZON_DETAILS_TABLE} td", "nodes"),
        Field("date_bullets", "#detailBulletsWrapper_feature_div>#detailBullets_feature_div>ul>li>span", "deep_nodes"),
        Field(
            "fulfiller_raw",
            'div.offer-display-feature-text[offer-display-feature-name="desktop-fulfiller-info"] span',
            "node",
        ),
        # Older page layouts: the rating link and the breadcrumb trail.
        Field("popover_rating_raw", "#acrPopover a>span", "node"),
        Field("bought_html_text", "span#social-proofing-faceout-title-tk_bought", "text"),
        Field("breadcrumbs", "#wayfinding-breadcrumbs_feature_div li a", "attrs", "href"),
    )
    + _variation_fields()
)

ALLEGRO_PURCHASE_BOX = ".mpof_ki.m389_6m.m7er_k4.m7f5_sf.mp4t_56.mwdn_1"

ALLEGRO_LISTING = PageSpec(
    container="article[data-analytics-view-custom-index0]",
    records_column="cards",
    fields=(
        Field("url", "h2 > a", "attr", "href"),
        Field("title", "h2 > a", "text"),
        Field("image_url", "img[src]", "attr", "src"),
        Field("purchase_text", ".msa3_z4.mgn2_12", "text", within=ALLEGRO_PURCHASE_BOX),
    ),
)

ALLEGRO_OFFER = PageSpec(
    fields=(
        Field("rating_text", "#showproduct-left-column-wrapper div.mwdn_1_m.mpof_ki.m389_6m span", "text"),
        Field("price_label", 'div[aria-label^="cena"]', "attr", "aria-label"),
        Field("reviews_text", 'a[href="#productReviews"]', "text"),
        Field("shop_name", "div.m3h2_16.mp0t_ji.m9qz_yo.munh_0.mp4t_0.mqu1_1j.mgmw_wo.mgn2_16.mgn2_17_s", "text"),
        Field("is_smart", 'img[src*="brand-subbrand-smart"]', "exists"),
    )
)

EMAG_LISTING = PageSpec(
    container=".card-item.card-standard.js-product-data",
    records_column="cards",
    fields=(
        Field("url", "h2 a.card-v2-title", "attr", "href"),
        Field("title", "h2 a.card-v2-title", "text"),
        Field("image_url", ".card-v2-thumb-inner img", "attr", "src"),
        Field("price_text", ".product-new-price", "compact"),
    ),
)

EMAG_PRODUCT = PageSpec(
    fields=(
        Field("rating_text", "p.review-rating-data", "text"),
        Field("positive_rate", "div.recommending-reviews.js-recommending-reviews p.semibold", "text"),
        Field("review_count_text", "div.verified-reviews.js-verified-reviews p.semibold", "text"),
        Field("in_stock", "p.stock-and-genius span.label-in_stock", "exists"),
    )
)

TEMU_BESTSELLERS = PageSpec(
    container="._6q6qVUF5._1UrrHYym",
    records_column="cards",
    fields=(
        Field("href", "a._2Tl9qLr1._3ZME5MBZ", "attr", "href"),
        Field("image_url", "img.goods-img-external", "attr", "src"),
        Field("title", "h3._2BvQbnbN", "compact"),
        Field("price_text", "span.LiwdOzUs", "compact"),
        Field("purchase_text", "span._3vfo0XTx", "compact"),
    ),
)
