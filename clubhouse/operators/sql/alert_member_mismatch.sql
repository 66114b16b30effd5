-- Alerts naming another member than their subscription.
SELECT a.alert_id, a.subscription_id, a.member_id AS alert_member_id, s.member_id AS subscription_member_id
FROM alerts a JOIN subscriptions s ON s.subscription_id = a.subscription_id
WHERE a.member_id IS DISTINCT FROM s.member_id
