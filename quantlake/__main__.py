from quantlake.commands import main

main()
