-- Member-months by payer and year over the published enrollment.
-- Repeated enrollment rows count each time; a null payer forms its own group.
SELECT payer_id, year, COUNT(*) AS member_months
FROM enrollment
GROUP BY payer_id, year
ORDER BY payer_id, year
