from civicflow.commands import main

main()
