SELECT DISTINCT upper(md5(upper(card_subtype))) AS card_subtype_sk, card_subtype
FROM sat_card_details
WHERE card_subtype IS NOT NULL
