WITH RECURSIVE links AS (
    SELECT one.account_id, other.account_id AS neighbour
    FROM clean_accounts AS one
    JOIN clean_accounts AS other
        ON one.parent_account_id = other.account_id
        OR other.parent_account_id = one.account_id
        OR (one.domain = other.domain
            AND one.domain NOT IN ('', 'example.test', 'ourco.example', 'unknown.example'))
),
reachable AS (
    SELECT account_id, account_id AS member FROM clean_accounts
    UNION
    SELECT reachable.account_id, neighbour FROM reachable JOIN links ON links.account_id = member
)
SELECT account_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY 1
