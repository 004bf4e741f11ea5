WITH RECURSIVE backwards AS (
    SELECT subscription_id,
           if(replaced_by_subscription_id IS NULL, 'ended', 'dangling') AS outcome,
           subscription_id AS final_subscription_id,
           0 AS hops,
           arr AS final_arr
    FROM clean_subscriptions AS term
    ANTI JOIN clean_subscriptions AS successor
        ON successor.subscription_id = term.replaced_by_subscription_id
    UNION ALL
    SELECT term.subscription_id, outcome, final_subscription_id, hops + 1, final_arr
    FROM backwards
    JOIN clean_subscriptions AS term ON replaced_by_subscription_id = backwards.subscription_id
)
SELECT subscription_id, coalesce(outcome, 'cycle') AS outcome, final_subscription_id, hops, final_arr
FROM clean_subscriptions
LEFT JOIN backwards USING (subscription_id)
