WITH offers AS (
    SELECT t.*, split, coalesce(supplier_size, 'unknown') AS size,
        coalesce(procedure_type, 'unknown') AS kind
    FROM training_set t
    JOIN chronological_split USING (offer_no, line_no)
), learned AS (
    SELECT list_sort(list(DISTINCT size)) AS sizes, list_sort(list(DISTINCT kind)) AS kinds,
        [
            median(awarded_suppliers::DOUBLE), median(prior_success_rate), median(budget_ratio),
            median(prior_products::DOUBLE), median(requested_quantity), median(offered_quantity),
            median(bidders::DOUBLE), median(relative_price)
        ] AS medians
    FROM offers
    WHERE split = 'train'
)
SELECT offer_no, line_no, split,
    list_concat(
        [(known = size)::DOUBLE FOR known IN sizes],
        [(known = kind)::DOUBLE FOR known IN kinds],
        list_transform(
            [
                awarded_suppliers, prior_success_rate, budget_ratio, prior_products,
                requested_quantity, offered_quantity, bidders, relative_price
            ],
            lambda number, place: coalesce(number, medians[place], 0)
        )
    ) AS features
FROM offers, learned
